SELECT if(change_mpg > 0, 'improved', 'declined') AS direction,
       (row_number() OVER (
           PARTITION BY direction ORDER BY abs(change_mpg) DESC, manufacturer, model
       ))::INTEGER AS position,
       *
FROM paired_models
WHERE change_mpg <> 0
QUALIFY position <= 25
