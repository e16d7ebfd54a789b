WITH ticks AS (
    SELECT '' AS trial, INTERVAL 168 HOUR AS width, user_id AS id, event_id, ts AS event_ts,
        value AS curr_val
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
),
$scores
SELECT id AS user_id, event_id, event_ts AS ts, curr_val AS value, history_size, mean, std, z_score
FROM scores WHERE z_score > 2
