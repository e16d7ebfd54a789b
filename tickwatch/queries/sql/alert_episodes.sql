WITH marked AS (
    SELECT *,
        event_ts > lag(event_ts) OVER (PARTITION BY id ORDER BY event_ts) + INTERVAL 15 MINUTE
            AS after_gap
    FROM raw_alerts WHERE id IS NOT NULL AND isfinite(z_score)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY event_ts) AS episode
    FROM marked
)
SELECT id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(DISTINCT alert_id) AS alerts,
    max(z_score) AS peak_z, first(event_ts ORDER BY z_score DESC, event_ts) AS peak_ts
FROM numbered GROUP BY id, episode
