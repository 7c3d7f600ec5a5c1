SELECT *, row_number() OVER (ORDER BY median_combined_mpg DESC, manufacturer) AS position
FROM (
    SELECT manufacturer, count(DISTINCT model) AS distinct_models,
           count(*) AS model_year_observations, median(COLUMNS('_mpg$'))
    FROM model_year_medians
    GROUP BY manufacturer
)
WHERE distinct_models >= 3
