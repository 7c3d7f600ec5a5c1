SELECT manufacturer, sum(ratings)::BIGINT AS configurations, count(*) AS distinct_models,
       first(model ORDER BY ratings DESC, model) AS largest_model,
       max(ratings) / sum(ratings) AS largest_model_share, count(*) >= 3 AS qualifies
FROM (
    SELECT manufacturer, model, sum(configurations) AS ratings FROM model_year_medians GROUP BY ALL
)
GROUP BY manufacturer
