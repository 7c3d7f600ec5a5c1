WITH bands (name, above, up_to) AS (
    VALUES ('Low', 0, 18), ('Moderate', 18, 23), ('Efficient', 23, 28), ('High', 28, 1000)
)
SELECT older.name AS older_band, newer.name AS newer_band, count(*) AS models,
       count(*) / sum(count(*)) OVER (PARTITION BY older.name) AS share
FROM paired_models
JOIN bands AS older ON older_mpg > older.above AND older_mpg <= older.up_to
JOIN bands AS newer ON newer_mpg > newer.above AND newer_mpg <= newer.up_to
GROUP BY older.name, newer.name
