WITH $topic_objects, $quotes, $number_texts, $decoded,
ticks AS (
    SELECT 'price' AS trial, INTERVAL 3 HOUR AS width, id, event_id, event_ts, price AS curr_val
    FROM decoded
    WHERE id IS NOT NULL AND isfinite(price) AND event_ts >= received_at - INTERVAL 3 HOUR
),
$scores
SELECT id, event_id, event_ts, curr_val, history_size, trial AS metric_name, mean, std, z_score
FROM scores WHERE z_score > 2.5
