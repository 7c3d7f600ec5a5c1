SELECT *
FROM (
    SELECT unnest([if(year = 2008, 'year', NULL), if(class = 'roadster', 'class', NULL),
                   if(manufacturer = 'belthorix', 'manufacturer', NULL)]) AS lookup,
           config_id, manufacturer, model, year, class, combined_mpg
    FROM clean_typed_ratings
)
WHERE lookup IS NOT NULL
