WITH $selected,
coin AS (
    SELECT id, symbol FROM raw_events WHERE id IS NOT NULL AND symbol IS NOT NULL
    ORDER BY symbol <> 'BTC', symbol, id LIMIT 1
),
marks AS (
    SELECT id, 'price' AS kind, event_ts, price FROM raw_events WHERE event_ts IS NOT NULL
    UNION ALL BY NAME
    SELECT id, 'alert' AS kind, event_ts, curr_price AS price, z_score, mean, std FROM selected
)
SELECT id, symbol, kind, rank() OVER (PARTITION BY kind ORDER BY event_ts) AS time_rank, event_ts,
    price, z_score, mean, std
FROM marks JOIN coin USING (id)
