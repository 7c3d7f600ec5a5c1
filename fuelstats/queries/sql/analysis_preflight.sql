WITH seen AS (
    SELECT 'ratings_raw' AS source, manufacturer, model, year FROM clean_vehicles
    UNION
    SELECT 'rating_history', manufacturer, model, year FROM clean_typed_ratings
), ends AS (
    SELECT source, min(year) AS first_year, max(year) AS last_year FROM seen GROUP BY ALL
), found AS (
    SELECT source, 'two_years' AS check_name FROM seen GROUP BY source, year
    UNION ALL
    SELECT source, 'paired_models'
    FROM seen JOIN ends USING (source)
    WHERE year IN (first_year, last_year) AND manufacturer IS NOT NULL AND model IS NOT NULL
    GROUP BY source, manufacturer, model
    HAVING count(*) = 2
    UNION ALL
    SELECT source, 'qualifying_manufacturers'
    FROM seen
    WHERE manufacturer IS NOT NULL
    GROUP BY source, manufacturer
    HAVING count(DISTINCT model) >= 3
)
SELECT source, check_name, count(found.source) AS observed,
       if(check_name = 'two_years', observed = 2, observed > 0) AS passed
FROM (
    SELECT source, unnest(['two_years', 'paired_models', 'qualifying_manufacturers']) AS check_name
    FROM (VALUES ('ratings_raw'), ('rating_history')) AS sources (source)
) LEFT JOIN found USING (source, check_name)
GROUP BY source, check_name
