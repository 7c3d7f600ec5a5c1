SELECT *
FROM (
    SELECT year, count(*) AS configurations, favg(combined_mpg) AS avg_combined_mpg,
           median(combined_mpg) AS median_combined_mpg
    FROM clean_vehicles
    GROUP BY ALL
) JOIN (
    SELECT year, count(*) AS deduplicated_configurations,
           favg(combined_mpg) AS deduplicated_avg_combined_mpg,
           median(combined_mpg) AS deduplicated_median_combined_mpg
    FROM (SELECT DISTINCT * FROM clean_vehicles)
    GROUP BY ALL
) USING (year)
