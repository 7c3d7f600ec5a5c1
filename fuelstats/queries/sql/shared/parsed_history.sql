SELECT *, $in_range AS is_valid
FROM (SELECT config_id, $typed_cells, remarks FROM rating_history)
