SELECT make_timestamp(epoch_us(coalesce(issued_at, received_at)))::DATE AS feed_date,
       count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries,
       count(*) FILTER (is_valid) AS rows_clean,
       count(*) FILTER (NOT is_valid) AS invalid_rows_removed,
       sum(null_cells)::BIGINT AS null_cells_raw,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400e6) AS late_messages
FROM parsed_messages
GROUP BY ALL
