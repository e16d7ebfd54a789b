WITH points AS (
    FROM raw_events WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(percent_change_1h)
),
leader AS (
    SELECT symbol AS leader_symbol, id AS leader_id FROM points
    WHERE symbol IS NOT NULL ORDER BY symbol <> 'BTC', symbol, id LIMIT 1
),
series AS (
    SELECT id, floor(epoch(event_ts) / 300)::BIGINT AS slot,
        last(percent_change_1h ORDER BY event_ts, event_id, percent_change_1h) AS v
    FROM points GROUP BY ALL
),
centred AS (
    SELECT id, slot, v - avg(v) OVER coin AS c FROM series
    WINDOW coin AS (PARTITION BY id) QUALIFY min(v) OVER coin < max(v) OVER coin
),
sized AS (SELECT *, sum(c * c) OVER (PARTITION BY id) AS squares FROM centred)
SELECT leader_symbol, leader_id, b.id, (b.slot - a.slot)::INT AS lag, count(*) AS pairs,
    sum(a.c * b.c) / sqrt(max(a.squares) * max(b.squares)) AS correlation
FROM leader JOIN sized a ON a.id = leader_id JOIN sized b ON b.slot BETWEEN a.slot AND a.slot + 72
GROUP BY ALL
