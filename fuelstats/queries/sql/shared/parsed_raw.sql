SELECT *, $in_range AS is_valid
FROM (SELECT $parsed_cells, ratings_raw AS given FROM ratings_raw)
