WITH $topic_objects, $quotes, $number_texts, $decoded
SELECT id, name, symbol, price, event_ts, volume_24h, percent_change_1h, event_id,
    count(*) OVER (PARTITION BY id) AS quotes_seen
FROM decoded
WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY event_ts DESC, received_at DESC, msg_partition DESC, msg_offset DESC
) = 1
