SELECT a.id, a.event_ts,
    last(price ORDER BY p.event_ts, price) FILTER (p.event_ts <= a.event_ts) AS start_price,
    last(price ORDER BY p.event_ts, price) FILTER (p.event_ts > a.event_ts) AS end_price,
    min(price) FILTER (p.event_ts > a.event_ts) AS low,
    max(price) FILTER (p.event_ts > a.event_ts) AS high,
    end_price / start_price AS price_ratio
FROM (SELECT DISTINCT id, event_ts FROM raw_alerts WHERE id IS NOT NULL) a
LEFT JOIN (FROM raw_events WHERE isfinite(price) AND price > 0) p
    ON p.id = a.id
    AND p.event_ts BETWEEN a.event_ts - INTERVAL 10 MINUTE AND a.event_ts + INTERVAL 1 HOUR
GROUP BY a.id, a.event_ts
