SELECT count(*) AS rows_raw,
       count(*) FILTER (is_valid) AS rows_clean,
       count(*) - count(DISTINCT parsed_history) AS duplicate_rows_detected,
       count(*) FILTER (NOT is_valid) AS invalid_rows_removed,
       13 * count(*) - count(config_id) - count(manufacturer) - count(model) - count(displ)
           - count(year) - count(cyl) - count(trans) - count(drv) - count(cty) - count(hwy)
           - count(fl) - count(class) - count(remarks) AS null_cells_raw
FROM parsed_history
