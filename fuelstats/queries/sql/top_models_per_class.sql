SELECT year, class, manufacturer, model, count(*) AS configurations,
       median(combined_mpg) AS median_combined_mpg,
       rank() OVER (PARTITION BY year, class ORDER BY round(median_combined_mpg, 9) DESC)
           AS efficiency_rank
FROM clean_typed_ratings
WHERE class IS NOT NULL AND manufacturer IS NOT NULL AND model IS NOT NULL
GROUP BY year, class, manufacturer, model
QUALIFY efficiency_rank <= 10
