WITH $topic_objects, $quotes
SELECT msg_partition, msg_offset, received_at, msg_key, msg_value,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'empty'
        WHEN NOT readable THEN 'malformed'
        WHEN id IS NULL THEN 'no_id'
        WHEN event_ts IS NULL THEN 'no_time'
        WHEN isfinite(percent_change_1h) IS NOT TRUE THEN 'no_metric'
        WHEN event_ts < received_at - INTERVAL 3 HOUR THEN 'too_late'
    END AS reason
FROM numbers
WHERE reason IS NOT NULL
