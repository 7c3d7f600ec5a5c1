SELECT config_id, $clean_columns, remarks
FROM parsed_history
WHERE is_valid
