WITH spelled AS (
    SELECT manufacturer, model, count(*) AS configurations,
           bool_or(year = 1999) AS older, bool_or(year = 2008) AS newer,
           list_transform([manufacturer, model],
                          lambda name: nfc_normalize(lower(replace(name, chr(8203), '')))) AS folded
    FROM clean_vehicles
    WHERE manufacturer IS NOT NULL AND model IS NOT NULL
    GROUP BY manufacturer, model
)
SELECT manufacturer, model, configurations,
       count(*) OVER alike AS spellings,
       first(manufacturer) OVER most_used AS usual_manufacturer,
       first(model) OVER most_used AS usual_model,
       bool_or(older) OVER alike AND bool_or(newer) OVER alike AND NOT (older AND newer)
           AS loses_pairing
FROM spelled
WINDOW alike AS (PARTITION BY folded),
       most_used AS (PARTITION BY folded ORDER BY configurations DESC, manufacturer, model)
QUALIFY spellings > 1
