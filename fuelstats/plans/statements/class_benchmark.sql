-- Classes by mean combined MPG, ranked without gaps. Means that agree to 9 places tie.
-- The windows see only distinct scores, each in at most 64 salted rows, so any number of classes
-- may tie. Scores are ordered within shelves of 0.001 MPG, of which there are at most 95,001.
WITH classes AS (
    SELECT *, round(mpg, 9) AS score, hash(class) & 63 AS salt
    FROM (SELECT class, count(*) AS observations,
                 avg(combined_mpg) AS mpg, avg(fuel_intensity_gal_per_100mi) AS gallons
          FROM vehicles
          GROUP BY ALL)
), scores AS (
    -- Naming every figure lets Spark reuse the shuffle of `classes` instead of scanning again.
    SELECT *, dense_rank() OVER (PARTITION BY shelf ORDER BY score DESC) AS rank_on_shelf
    FROM (SELECT score, salt, floor(score * 1000) AS shelf
          FROM classes
          GROUP BY ALL
          HAVING count(to_json(struct(observations, mpg, gallons))) > 0)
), shelves AS (
    SELECT shelf, sum(ranks) OVER (ORDER BY shelf DESC) - ranks AS ahead
    FROM (SELECT shelf, max(rank_on_shelf) AS ranks FROM scores GROUP BY shelf)
)
SELECT class,
       observations,
       round(mpg + 1e-9, 2) AS avg_combined_mpg,
       round(gallons + 1e-9, 2) AS avg_gal_per_100mi,
       ahead + rank_on_shelf AS efficiency_rank
FROM scores JOIN shelves USING (shelf) JOIN classes USING (score, salt)
ORDER BY efficiency_rank, class
