SELECT $clean_columns
FROM parsed_raw
WHERE is_valid
