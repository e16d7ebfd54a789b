WITH $listing_objects, $quotes, $number_texts, $decoded,
ticks AS (
    SELECT '' AS trial, INTERVAL 1 HOUR AS width, id, event_id, event_ts,
        percent_change_1h AS curr_val
    FROM decoded
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(percent_change_1h)
),
$scores
SELECT e.id, events, distinct_events, count(z_score) AS alerts,
    count(*) FILTER (z_score >= 3) AS severe_alerts, max(z_score) AS max_z
FROM (
    SELECT id, count(*) AS events, count(DISTINCT event_id) AS distinct_events
    FROM decoded GROUP BY id
) e
LEFT JOIN (FROM scores WHERE z_score > 2) a ON a.id = e.id
GROUP BY ALL
