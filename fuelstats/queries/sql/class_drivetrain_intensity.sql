SELECT *,
       avg_gal_per_100mi / max(avg_gal_per_100mi) FILTER (level = 'all') OVER () AS intensity_ratio
FROM (
    SELECT ['class_drv', 'class', 'drv', 'all'][grouping(class, drv) + 1] AS level, class, drv,
           count(*) AS observations, favg(fuel_intensity_gal_per_100mi) AS avg_gal_per_100mi,
           median(fuel_intensity_gal_per_100mi) AS median_gal_per_100mi
    FROM clean_vehicles
    WHERE class IS NOT NULL AND drv IS NOT NULL
    GROUP BY CUBE (class, drv)
    HAVING count(*) > 0
)
