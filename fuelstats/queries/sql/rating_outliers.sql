SELECT config_id, year, class, combined_mpg, q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence, if(combined_mpg < lower_fence, 'low', 'high') AS side
FROM clean_typed_ratings
JOIN (
    SELECT year, class, quantile_cont(combined_mpg, 0.25) AS q1,
           quantile_cont(combined_mpg, 0.75) AS q3
    FROM clean_typed_ratings
    GROUP BY ALL
) USING (year, class)
WHERE combined_mpg NOT BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9
