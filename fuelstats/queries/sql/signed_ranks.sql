SELECT manufacturer, model, change_mpg,
       rank() OVER (ORDER BY abs(change_mpg))
           + (count(*) OVER (PARTITION BY abs(change_mpg)) - 1) / 2 AS abs_rank,
       sign(change_mpg) * abs_rank AS signed_rank
FROM paired_models
WHERE change_mpg <> 0
