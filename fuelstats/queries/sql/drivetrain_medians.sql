SELECT drv, count(*) AS observations, median(combined_mpg) AS median_combined_mpg,
       row_number() OVER (ORDER BY median_combined_mpg, drv) AS position
FROM clean_vehicles
WHERE drv IS NOT NULL
GROUP BY drv
