SELECT manufacturer, model, year, count(*) AS configurations, median(combined_mpg) AS mpg
FROM clean_typed_ratings
WHERE manufacturer IS NOT NULL AND model IS NOT NULL
GROUP BY ALL
