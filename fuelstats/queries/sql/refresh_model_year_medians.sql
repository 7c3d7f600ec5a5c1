SELECT manufacturer, model, year,
       CASE WHEN earlier.mpg IS NULL THEN 'added'
            WHEN later.mpg IS NULL THEN 'removed'
            ELSE 'updated' END AS status,
       coalesce(earlier.configurations, 0) AS old_configurations,
       coalesce(later.configurations, 0) AS new_configurations,
       earlier.mpg AS old_median_combined_mpg, later.mpg AS new_median_combined_mpg
FROM history_model_years AS earlier
FULL JOIN (
    SELECT manufacturer, model, year, count(*) AS configurations, median(combined_mpg) AS mpg
    FROM merge_rating_revisions
    WHERE manufacturer IS NOT NULL AND model IS NOT NULL
    GROUP BY ALL
) AS later USING (manufacturer, model, year)
WHERE old_configurations <> new_configurations OR abs(later.mpg - earlier.mpg) > 1e-9
