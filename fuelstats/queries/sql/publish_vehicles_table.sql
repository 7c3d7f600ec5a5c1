SELECT year, class, manufacturer, count(*) AS configurations,
       min(combined_mpg) AS min_combined_mpg, max(combined_mpg) AS max_combined_mpg
FROM clean_vehicles
GROUP BY ALL
