WITH $topic_objects, $quotes,
marked AS (
    SELECT id, event_ts,
        event_ts > lag(event_ts) OVER (PARTITION BY id ORDER BY event_ts) + INTERVAL 1 HOUR
            AS after_gap
    FROM numbers WHERE id IS NOT NULL AND event_ts >= received_at - INTERVAL 3 HOUR
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY event_ts) AS stretch
    FROM marked
)
SELECT id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS ticks,
    last_ts + INTERVAL 1 HOUR AS expires_at,
    expires_at < (SELECT max(event_ts) FROM marked) AS timed_out
FROM numbered GROUP BY id, stretch
