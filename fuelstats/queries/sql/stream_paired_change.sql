SELECT manufacturer, model, median(combined_mpg) FILTER (year = 1999) AS older_mpg,
       median(combined_mpg) FILTER (year = 2008) AS newer_mpg, newer_mpg - older_mpg AS change_mpg,
       greatest(min(received_at) FILTER (year = 1999), min(received_at) FILTER (year = 2008))
           AS paired_at
FROM stream_clean_ingest
WHERE manufacturer IS NOT NULL AND model IS NOT NULL
GROUP BY manufacturer, model
HAVING change_mpg IS NOT NULL
