WITH $topic_objects, $quotes, $number_texts, $decoded
SELECT event_id, msg_partition, msg_offset, id, symbol, price, event_ts, percent_change_1h
FROM decoded
WHERE id IS NOT NULL AND event_ts >= received_at - INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_partition, msg_offset) = 1
