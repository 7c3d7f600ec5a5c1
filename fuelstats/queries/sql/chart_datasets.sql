SELECT *, row_number() OVER (
           PARTITION BY chart, series ORDER BY if(series = 'combined', value, 0), label
       ) AS position
FROM (
    SELECT 'year' AS chart, 'city' AS series, year::VARCHAR AS label, median_city_mpg AS value
    FROM year_medians
    UNION ALL SELECT 'year', 'highway', year::VARCHAR, median_highway_mpg FROM year_medians
    UNION ALL SELECT 'class', 'combined', class, median_combined_mpg FROM class_medians
    UNION ALL SELECT 'drivetrain', 'combined', drv, median_combined_mpg FROM drivetrain_medians
    UNION ALL
    SELECT 'manufacturer', 'combined', manufacturer, median_combined_mpg FROM manufacturer_medians
    UNION ALL SELECT 'scatter', 'points', year::VARCHAR, configurations FROM year_coverage
)
