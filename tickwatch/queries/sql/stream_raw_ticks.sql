WITH $topic_objects, $quotes, $number_texts, $decoded
-- Without processing_time, which depends on when the stream ran.
SELECT event_id, id, nullif(name, '') AS name, nullif(symbol, '') AS symbol, price, event_ts,
    volume_24h, volume_change_24h, percent_change_1h, percent_change_24h, event_dt
FROM decoded
