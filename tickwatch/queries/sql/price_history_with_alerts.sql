WITH $selected
SELECT id, row_number() OVER (PARTITION BY id ORDER BY event_ts, event_id, price NULLS FIRST) AS seq,
    event_id, event_ts, price, coalesce(marks, 0) AS alerts, max_z
FROM raw_events
LEFT JOIN (
    SELECT id, event_id, count(*) AS marks, max(z_score) AS max_z FROM selected GROUP BY ALL
) USING (id, event_id)
WHERE id IS NOT NULL AND event_ts IS NOT NULL
