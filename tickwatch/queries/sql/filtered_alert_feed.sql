WITH $selected
SELECT rank() OVER (ORDER BY event_ts DESC) AS newest_rank, alert_id, event_id, id,
    coalesce((SELECT min(symbol) FROM raw_events e WHERE e.id = a.id), id::VARCHAR) AS symbol,
    event_ts, curr_price, mean, std, z_score, event_dt
FROM selected a
WHERE event_dt BETWEEN DATE '2025-03-05' AND DATE '2025-03-11'
