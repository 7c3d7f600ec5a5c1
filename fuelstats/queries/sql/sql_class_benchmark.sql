SELECT class, count(*) AS observations, round(favg(combined_mpg) + 1e-9, 2) AS avg_combined_mpg,
       round(favg(fuel_intensity_gal_per_100mi) + 1e-9, 2) AS avg_gal_per_100mi,
       dense_rank() OVER (ORDER BY round(favg(combined_mpg), 9) DESC) AS efficiency_rank
FROM clean_vehicles
GROUP BY class
