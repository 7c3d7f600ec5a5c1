SELECT (SELECT median(change_mpg) FROM paired_models) AS paired_median_change,
       (SELECT median(mpg_2008) - median(mpg_1999) FROM year_pivot) AS model_median_change,
       median(combined_mpg) FILTER (year = 2008) - median(combined_mpg) FILTER (year = 1999)
           AS configuration_median_change,
       favg(combined_mpg) FILTER (year = 2008) - favg(combined_mpg) FILTER (year = 1999)
           AS configuration_mean_change
FROM clean_vehicles
