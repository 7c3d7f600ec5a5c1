SELECT min(message_id) AS first_message_id, count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM parsed_messages
GROUP BY manufacturer, model, displ, year, cyl, trans, drv, cty, hwy, fl, class
HAVING count(*) > 1
