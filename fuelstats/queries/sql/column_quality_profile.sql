WITH limits (column_name, low, high) AS (
    VALUES ('manufacturer', NULL, NULL), ('model', NULL, NULL), ('displ', 0.5, 10),
           ('year', 1980, 2030), ('cyl', 2, 16), ('trans', NULL, NULL), ('drv', NULL, NULL),
           ('cty', 5, 100), ('hwy', 5, 100), ('fl', NULL, NULL), ('class', NULL, NULL)
), cells AS (
    SELECT column_name, cell, cell IS NULL OR cell IN $null_tokens AS missing,
           regexp_replace(cell, $padding, '', 'g') AS stripped,
           try_cast(regexp_extract(cell, $numeral, 1) AS DOUBLE) AS number
    FROM (SELECT * FROM ratings_raw UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
)
SELECT column_name,
       count(*) FILTER (missing) AS null_cells,
       count(*) FILTER (low IS NULL AND NOT missing AND stripped <> cell) AS padded_cells,
       count(*) FILTER (low IS NULL AND NOT missing AND stripped = '') AS blank_cells,
       count(*) FILTER (low IS NOT NULL AND NOT missing AND number IS NULL) AS unparsable_cells,
       count(*) FILTER (number NOT BETWEEN low AND high) AS out_of_range_cells,
       count(DISTINCT stripped) FILTER (low IS NULL AND NOT missing)
           + count(DISTINCT number) FILTER (low IS NOT NULL) AS distinct_values
FROM limits LEFT JOIN cells USING (column_name)
GROUP BY column_name
