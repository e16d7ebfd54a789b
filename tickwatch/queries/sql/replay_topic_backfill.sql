WITH $topic_objects, $quotes, $number_texts, $decoded
SELECT msg_partition, msg_offset, event_id, id, name, symbol, price, event_ts, volume_24h,
    volume_change_24h, percent_change_1h, percent_change_24h, event_dt
FROM decoded
