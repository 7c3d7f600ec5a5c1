WITH classes AS (
    SELECT class, count(*) FILTER (year = 1999) AS older, count(*) FILTER (year = 2008) AS newer,
           favg(fuel_intensity_gal_per_100mi) FILTER (year = 1999) AS older_gal,
           favg(fuel_intensity_gal_per_100mi) FILTER (year = 2008) AS newer_gal
    FROM clean_vehicles
    WHERE year IN (1999, 2008)
    GROUP BY class
), effects AS (
    SELECT class, older / sum(older) OVER () AS older_share,
           newer / sum(newer) OVER () AS newer_share, older_gal, newer_gal,
           (older_share + newer_share) / 2 * (newer_gal - older_gal) AS within_effect,
           (newer_share - older_share) * list_avg([older_gal, newer_gal]) AS mix_effect
    FROM classes
    QUALIFY sum(older) OVER () > 0 AND sum(newer) OVER () > 0
)
SELECT * REPLACE (if(abs(within_effect) >= 1e-12, within_effect, 0) AS within_effect,
                  if(abs(mix_effect) >= 1e-12, mix_effect, 0) AS mix_effect)
FROM effects
