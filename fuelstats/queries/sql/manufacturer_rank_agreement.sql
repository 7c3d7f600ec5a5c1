SELECT manufacturer, median_combined_mpg AS median_score, mean_score,
       rank() OVER (ORDER BY round(median_score, 9) DESC) AS median_rank,
       rank() OVER (ORDER BY round(mean_score, 9) DESC) AS mean_rank,
       mean_rank - median_rank AS rank_gap
FROM manufacturer_medians
JOIN (
    SELECT manufacturer, favg(model_year_combined_mpg) AS mean_score
    FROM model_year_means
    WHERE model IS NOT NULL
    GROUP BY ALL
) USING (manufacturer)
