SELECT older.year AS older_year, newer.year AS newer_year, newer.mpg - older.mpg AS change
FROM history_model_years AS older JOIN history_model_years AS newer USING (manufacturer, model)
WHERE older.year < newer.year
