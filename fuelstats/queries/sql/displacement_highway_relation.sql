SELECT year, count(*) AS observations,
       if(min(displ) < max(displ) AND min(hwy) < max(hwy), corr(hwy, displ), NULL) AS pearson_r,
       if(pearson_r IS NOT NULL, corr(hwy_rank, displ_rank), NULL) AS spearman_rho,
       if(min(displ) < max(displ), regr_slope(hwy, displ), NULL) AS slope,
       if(min(displ) < max(displ), regr_intercept(hwy, displ), NULL) AS intercept
FROM (
    SELECT year, displ, hwy,
           rank() OVER (PARTITION BY year ORDER BY displ)
               + (count(*) OVER (PARTITION BY year, displ) - 1) / 2 AS displ_rank,
           rank() OVER (PARTITION BY year ORDER BY hwy)
               + (count(*) OVER (PARTITION BY year, hwy) - 1) / 2 AS hwy_rank
    FROM clean_vehicles
)
GROUP BY year
