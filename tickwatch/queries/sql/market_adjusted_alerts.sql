WITH points AS (
    SELECT id, event_id, event_ts, percent_change_1h AS own_val,
        time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot
    FROM raw_events
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(percent_change_1h)
),
latest AS (
    SELECT slot, id, last(own_val ORDER BY event_ts, own_val) AS own_val FROM points GROUP BY ALL
),
medians AS (
    SELECT slot, list_sort(list(own_val))[(count(*) + 1) // 2] AS market_val
    FROM latest GROUP BY slot HAVING count(*) >= 3
),
market AS (
    SELECT s.slot, coalesce(market_val, 0) AS market_val
    FROM (SELECT DISTINCT slot FROM points) s ASOF LEFT JOIN medians m ON s.slot >= m.slot
),
-- The tie-break also carries the two values through the scoring.
ticks AS (
    SELECT '' AS trial, INTERVAL 1 HOUR AS width, id, event_ts, own_val - market_val AS curr_val,
        {'id': points.event_id, 'own_val': own_val, 'market_val': market_val} AS event_id
    FROM points JOIN market USING (slot)
),
$scores
SELECT id, s.event_id.id AS event_id, event_ts, s.event_id.own_val AS curr_val,
    s.event_id.market_val AS market_val, s.curr_val AS excess, history_size, mean, std, z_score
FROM scores s WHERE z_score > 2
