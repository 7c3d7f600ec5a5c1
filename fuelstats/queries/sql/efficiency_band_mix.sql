SELECT year, efficiency_band, count(config_id) AS configurations,
       configurations / sum(configurations) OVER (PARTITION BY year) AS share
FROM (
    SELECT year, unnest(['Low', 'Moderate', 'Efficient', 'High']) AS efficiency_band
    FROM (SELECT DISTINCT year FROM clean_typed_ratings)
) LEFT JOIN clean_typed_ratings USING (year, efficiency_band)
GROUP BY year, efficiency_band
