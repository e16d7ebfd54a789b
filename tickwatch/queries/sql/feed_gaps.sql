WITH heard AS (
    SELECT DISTINCT id, event_ts FROM raw_events WHERE id IS NOT NULL AND event_ts IS NOT NULL
),
gaps AS (
    SELECT id, lag(event_ts) OVER (PARTITION BY id ORDER BY event_ts) AS gap_start,
        event_ts AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
    FROM heard QUALIFY gap_seconds > 600
)
SELECT *, gap_seconds > 3600 AS history_lost,
    NOT EXISTS (
        FROM heard
        WHERE event_ts > gap_start + INTERVAL 5 MINUTE AND event_ts < gap_end - INTERVAL 5 MINUTE
    ) AS outage
FROM gaps
