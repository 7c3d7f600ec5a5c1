-- Rows, distinct models and mean MPG per model year.
-- The 1e-9 keeps summation noise from pulling an exact half below its rounding point.
SELECT year,
       sum(ratings) AS source_observations,
       count(model_key) AS distinct_models,
       round(sum(city) / sum(ratings) + 1e-9, 2) AS avg_city_mpg,
       round(sum(highway) / sum(ratings) + 1e-9, 2) AS avg_highway_mpg,
       round(sum(combined) / sum(ratings) + 1e-9, 2) AS avg_combined_mpg
FROM (
    SELECT year, concat(manufacturer, ':', model) AS model_key, count(*) AS ratings,
           sum(cty) AS city, sum(hwy) AS highway, sum(combined_mpg) AS combined
    FROM vehicles
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY year
