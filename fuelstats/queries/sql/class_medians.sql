SELECT class, count(*) AS observations, median(combined_mpg) AS median_combined_mpg,
       row_number() OVER (ORDER BY median_combined_mpg DESC, class) AS position
FROM clean_vehicles
WHERE class IS NOT NULL
GROUP BY class
