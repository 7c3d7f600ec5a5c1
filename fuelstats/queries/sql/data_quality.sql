SELECT count(*) AS rows_raw,
       count(*) FILTER (is_valid) AS rows_clean,
       count(*) - count(DISTINCT (manufacturer, model, displ, year, cyl, trans, drv, cty, hwy, fl,
                                  class)) AS duplicate_rows_detected,
       count(*) FILTER (NOT is_valid) AS invalid_rows_removed,
       coalesce(sum(null_cells), 0)::BIGINT AS null_cells_raw
FROM parsed_raw
