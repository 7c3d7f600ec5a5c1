SELECT older_year, newer_year, count(*) AS paired_models, median(change) AS median_change_mpg,
       count(*) FILTER (change > 0) AS models_improved,
       count(*) FILTER (change = 0) AS models_unchanged,
       count(*) FILTER (change < 0) AS models_declined
FROM history_pairs
GROUP BY ALL
