WITH $stored_ticks, $scores
SELECT alert_id, event_id, id, event_ts, curr_price, mean, std, z_score, event_dt
FROM raw_alerts WHERE event_dt <> DATE '2025-03-11'
UNION ALL
SELECT event_id, event_id, id, event_ts, curr_val, mean, std, z_score, event_ts::DATE
FROM scores WHERE z_score > 2 AND event_ts::DATE = DATE '2025-03-11'
