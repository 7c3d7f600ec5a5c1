-- Three engine sizes, each closed on the left, in order of their rounded mean fuel intensity.
WITH segments AS (
    SELECT if(displ >= 3, '3.0L+', if(displ >= 2, '2.0-2.9L', '<2.0L')) AS displacement_segment,
           count(*) AS observations,
           round(avg(hwy) + 1e-9, 2) AS avg_highway_mpg,
           round(avg(fuel_intensity_gal_per_100mi) + 1e-9, 2) AS avg_gal_per_100mi
    FROM vehicles
    GROUP BY ALL
)
SELECT *, bigint(row_number() OVER (ORDER BY avg_gal_per_100mi, displacement_segment)) AS position
FROM segments
ORDER BY position
