SELECT manufacturer, model, max(median_combined_mpg) FILTER (year = 1999) AS mpg_1999,
       max(median_combined_mpg) FILTER (year = 2008) AS mpg_2008
FROM model_year_medians
WHERE year IN (1999, 2008)
GROUP BY ALL
