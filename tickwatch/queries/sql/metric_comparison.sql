WITH metrics AS (
    SELECT unnest(
        ['price', 'volume_24h', 'volume_change_24h', 'percent_change_1h', 'percent_change_24h']
    ) AS trial
),
ticks AS (
    SELECT trial, INTERVAL 1 HOUR AS width, id, event_id, event_ts, curr_val
    FROM raw_events UNPIVOT (
        curr_val FOR trial
        IN (price, volume_24h, volume_change_24h, percent_change_1h, percent_change_24h)
    )
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(curr_val)
),
$scores,
tracked AS (SELECT event_id FROM scores WHERE trial = 'percent_change_1h' AND z_score > 2)
SELECT trial AS metric_name, count(id) AS ticks, count(z_score) AS judged,
    count(*) FILTER (z_score > 2) AS alerts,
    count(DISTINCT id) FILTER (z_score > 2) AS coins_flagged,
    alerts / nullif(judged, 0) AS alert_rate,
    count(DISTINCT event_id) FILTER (z_score > 2 AND event_id IN (FROM tracked)) AS shared_events
FROM metrics LEFT JOIN scores USING (trial)
GROUP BY trial
