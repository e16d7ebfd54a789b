ticks AS (
    SELECT '' AS trial, INTERVAL 1 HOUR AS width, id, event_id, event_ts,
        percent_change_1h AS curr_val
    FROM raw_events
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(percent_change_1h)
)
