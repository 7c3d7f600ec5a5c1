SELECT *, row_number() OVER (ORDER BY avg_gal_per_100mi, displacement_segment) AS position
FROM (
    SELECT displacement_segment, count(*) AS observations,
           round(favg(hwy) + 1e-9, 2) AS avg_highway_mpg,
           round(favg(fuel_intensity_gal_per_100mi) + 1e-9, 2) AS avg_gal_per_100mi
    FROM clean_vehicles
    JOIN (VALUES ('<2.0L', 0, 2), ('2.0-2.9L', 2, 3), ('3.0L+', 3, 11))
        AS segments (displacement_segment, low, high) ON displ >= low AND displ < high
    GROUP BY ALL
)
