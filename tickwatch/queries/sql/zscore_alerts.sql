WITH $stored_ticks, $scores
SELECT * EXCLUDE (trial, seq), event_id AS alert_id, event_ts::DATE AS event_dt
FROM scores WHERE z_score > 2
