WITH ranked AS (
    SELECT year, manufacturer, count(*) AS models, median(mpg) AS median_combined_mpg,
           rank() OVER (PARTITION BY year ORDER BY round(median(mpg), 9) DESC) AS efficiency_rank
    FROM history_model_years
    WHERE manufacturer IN (
        SELECT manufacturer FROM history_model_years GROUP BY ALL HAVING count(DISTINCT model) >= 3
    )
    GROUP BY year, manufacturer
)
SELECT ranked.*, earlier.efficiency_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier
    ON earlier.manufacturer = ranked.manufacturer AND earlier.year = ranked.year - 1
