SELECT city_percent, class,
       median(1 / (city_percent / 100 / cty + (100 - city_percent) / 100 / hwy)) AS median_mpg,
       dense_rank() OVER (PARTITION BY city_percent ORDER BY round(median_mpg, 9) DESC)
           AS efficiency_rank
FROM (SELECT class, cty, hwy, unnest([0, 25, 55, 75, 100]) AS city_percent FROM clean_vehicles)
WHERE class IS NOT NULL
GROUP BY city_percent, class
