-- Manufacturers with enough models by the mean of their model-year means, so that many ratings of
-- one model neither qualify nor dominate. Means that agree to 9 places tie.
-- The windows see only distinct scores, each in at most 64 salted rows, so any number of makers
-- may tie. Scores are ordered within shelves of 0.001 MPG, of which there are at most 95,001.
WITH model_years AS (
    SELECT manufacturer, model, year, avg(combined_mpg) AS mpg, avg(displ) AS litres
    FROM vehicles
    GROUP BY ALL
), manufacturers AS (
    SELECT *, round(mpg, 9) AS score, hash(manufacturer) & 63 AS salt
    FROM (SELECT manufacturer, count(DISTINCT model) AS distinct_models,
                 count(*) AS model_year_observations, avg(mpg) AS mpg, avg(litres) AS litres
          FROM model_years
          GROUP BY ALL
          HAVING distinct_models >= :min_models)
), scores AS (
    -- Naming every figure lets Spark reuse the shuffle above instead of scanning again.
    SELECT score, salt, floor(score * 1000) AS shelf,
           count(to_json(struct(model_year_observations, litres))) AS tied
    FROM manufacturers
    GROUP BY ALL
), shelved AS (
    SELECT *, sum(tied) OVER (PARTITION BY shelf ORDER BY score DESC)
              - sum(tied) OVER (PARTITION BY shelf, score) + 1 AS rank_on_shelf
    FROM scores
), shelves AS (
    SELECT shelf, sum(ranks) OVER (ORDER BY shelf DESC) - ranks AS ahead
    FROM (SELECT shelf, sum(tied) AS ranks FROM scores GROUP BY shelf)
)
SELECT manufacturer,
       distinct_models,
       model_year_observations,
       round(mpg + 1e-9, 2) AS avg_combined_mpg,
       round(litres + 1e-9, 2) AS avg_displacement,
       ahead + rank_on_shelf AS efficiency_rank
FROM shelved JOIN shelves USING (shelf) JOIN manufacturers USING (score, salt)
ORDER BY efficiency_rank, manufacturer
