SELECT year, count(*) AS configurations, count(DISTINCT model) AS distinct_models
FROM clean_vehicles
GROUP BY ALL
