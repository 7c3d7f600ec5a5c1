SELECT query_number, title, group_label, measure, value
FROM (
    SELECT 1 AS query_number, 'year_balance' AS title, year::VARCHAR AS group_label,
           COLUMNS(* EXCLUDE (year))::DOUBLE
    FROM sql_year_balance
    UNION ALL BY NAME
    SELECT 2 AS query_number, 'class_benchmark' AS title, class AS group_label,
           COLUMNS(* EXCLUDE (class))::DOUBLE
    FROM sql_class_benchmark
    UNION ALL BY NAME
    SELECT 3 AS query_number, 'manufacturer_benchmark' AS title, manufacturer AS group_label,
           COLUMNS(* EXCLUDE (manufacturer))::DOUBLE
    FROM sql_manufacturer_benchmark
    UNION ALL BY NAME
    SELECT 4 AS query_number, 'displacement_segments' AS title, displacement_segment AS group_label,
           COLUMNS(* EXCLUDE (displacement_segment, position))::DOUBLE
    FROM sql_displacement_segments
) UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (query_number, title, group_label))))
