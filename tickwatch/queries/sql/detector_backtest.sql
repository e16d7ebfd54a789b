WITH windows AS (SELECT unnest([30, 60, 90, 180, 360]) AS trial),
ticks AS (
    SELECT trial, to_minutes(trial) AS width, id, event_id, event_ts, percent_change_1h AS curr_val
    FROM raw_events, windows
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(percent_change_1h)
),
$scores
SELECT trial AS window_minutes, threshold, count(z_score) AS judged,
    count(*) FILTER (z_score > threshold) AS alerts,
    count(DISTINCT id) FILTER (z_score > threshold) AS coins_flagged,
    alerts / nullif(judged, 0) AS alert_rate
FROM (SELECT trial, unnest([2.0, 2.5, 3.0, 3.5])::DOUBLE AS threshold FROM windows)
LEFT JOIN scores USING (trial)
GROUP BY trial, threshold
