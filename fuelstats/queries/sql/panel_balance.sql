SELECT manufacturer,
       count(DISTINCT model) FILTER (years = 2) AS models_paired,
       count(*) FILTER (years = 1 AND year = 1999) AS models_older_only,
       count(*) FILTER (years = 1 AND year = 2008) AS models_newer_only,
       sum(if(year = 1999, configurations, 0))::BIGINT AS configurations_older,
       sum(if(year = 2008, configurations, 0))::BIGINT AS configurations_newer,
       sum(if(years = 1, configurations, 0))::BIGINT AS configurations_unpaired
FROM (
    SELECT *, count(*) OVER (PARTITION BY manufacturer, model) AS years
    FROM model_year_medians
    WHERE year IN (1999, 2008)
)
GROUP BY manufacturer
