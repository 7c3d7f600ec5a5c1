SELECT message_id, received_at, $clean_columns
FROM parsed_messages
WHERE is_valid
