SELECT manufacturer, model, older.median_combined_mpg AS older_mpg,
       newer.median_combined_mpg AS newer_mpg, newer_mpg - older_mpg AS change_mpg
FROM model_year_medians AS older JOIN model_year_medians AS newer USING (manufacturer, model)
WHERE older.year = 1999 AND newer.year = 2008
