WITH $selected,
bars AS (
    SELECT id, date_trunc('hour', event_ts) AS hour_start,
        first(price ORDER BY event_ts, price) AS open_price, max(price) AS high, min(price) AS low,
        last(price ORDER BY event_ts, price) AS close_price, count(DISTINCT event_id) AS events
    FROM raw_events WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price)
    GROUP BY ALL
)
SELECT *,
    (
        SELECT count(DISTINCT alert_id) FROM selected a
        WHERE a.id = bars.id AND date_trunc('hour', a.event_ts) = hour_start
    ) AS alerts
FROM bars
