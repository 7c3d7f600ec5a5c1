SELECT year, count(*) AS models, median(COLUMNS('^median_'))
FROM model_year_medians
GROUP BY year
