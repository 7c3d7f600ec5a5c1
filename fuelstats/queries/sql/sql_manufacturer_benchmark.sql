SELECT manufacturer, count(DISTINCT model) AS distinct_models, count(*) AS model_year_observations,
       round(favg(model_year_combined_mpg) + 1e-9, 2) AS avg_combined_mpg,
       round(favg(model_year_displacement) + 1e-9, 2) AS avg_displacement,
       rank() OVER (ORDER BY round(favg(model_year_combined_mpg), 9) DESC) AS efficiency_rank
FROM model_year_means
GROUP BY manufacturer
HAVING distinct_models >= 3
