SELECT manufacturer, model, year, count(*) AS configurations, median(cty) AS median_city_mpg,
       median(hwy) AS median_highway_mpg, median(combined_mpg) AS median_combined_mpg,
       median(fuel_intensity_gal_per_100mi) AS median_fuel_intensity
FROM clean_vehicles
WHERE manufacturer IS NOT NULL AND model IS NOT NULL
GROUP BY ALL
