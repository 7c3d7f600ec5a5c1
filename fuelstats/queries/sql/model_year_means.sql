SELECT manufacturer, model, year, favg(combined_mpg) AS model_year_combined_mpg,
       favg(displ) AS model_year_displacement
FROM clean_vehicles
GROUP BY ALL
