-- Every set of paired changes that is given a signed-rank test.
SELECT 'all' AS split_by, '' AS label, change_mpg AS change FROM paired_models
UNION ALL
SELECT 'manufacturer', manufacturer, change_mpg FROM paired_models
UNION ALL
SELECT 'step', newer_year::VARCHAR, change FROM history_pairs WHERE newer_year = older_year + 1
UNION ALL
SELECT 'metric', unnest(['city', 'highway', 'combined', 'fuel_intensity']),
       unnest([newer.median_city_mpg - older.median_city_mpg,
               newer.median_highway_mpg - older.median_highway_mpg,
               newer.median_combined_mpg - older.median_combined_mpg,
               newer.median_fuel_intensity - older.median_fuel_intensity])
FROM model_year_medians AS older JOIN model_year_medians AS newer USING (manufacturer, model)
WHERE older.year = 1999 AND newer.year = 2008
