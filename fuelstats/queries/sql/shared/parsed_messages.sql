SELECT *, $in_range AS is_valid
FROM (
    SELECT message_id, issued_at, received_at, deliveries, $parsed_cells
    FROM (SELECT *, count(*) AS deliveries FROM rating_feed GROUP BY ALL)
)
