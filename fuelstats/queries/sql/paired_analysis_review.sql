WITH models AS (
    SELECT median(combined_mpg) FILTER (year = 1999) AS "1999",
           median(combined_mpg) FILTER (year = 2008) AS "2008",
           "2008" - "1999" AS change
    FROM stored_vehicles
    WHERE manufacturer IS NOT NULL AND model IS NOT NULL
    GROUP BY manufacturer, model
    HAVING change IS NOT NULL
), described AS (
    SELECT series, count(value) AS pairs, favg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS minimum, quantile_cont(value, 0.25) AS p25, median(value) AS p50,
           quantile_cont(value, 0.75) AS p75, max(value) AS maximum
    FROM (VALUES ('1999'), ('2008'), ('change')) AS wanted (series)
    LEFT JOIN (SELECT * FROM models UNPIVOT (value FOR series IN (COLUMNS(*)))) USING (series)
    GROUP BY series
)
SELECT series, pairs, round_even(round(COLUMNS(* EXCLUDE (series, pairs)) * 100, 7), 0) / 100
FROM described
