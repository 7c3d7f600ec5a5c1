SELECT year, source_observations, distinct_models, round(COLUMNS('^avg_') + 1e-9, 2)
FROM (
    SELECT year, favg(cty) AS avg_city_mpg, favg(hwy) AS avg_highway_mpg,
           favg(combined_mpg) AS avg_combined_mpg, count(*) AS source_observations,
           count(DISTINCT model_key) AS distinct_models
    FROM (SELECT *, manufacturer || ':' || model AS model_key FROM clean_vehicles)
    GROUP BY ALL
)
