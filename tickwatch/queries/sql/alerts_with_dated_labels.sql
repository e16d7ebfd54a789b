WITH $label_history
SELECT alert_id, a.id, event_ts, z_score, version, name, symbol
FROM raw_alerts a
LEFT JOIN label_history h
    ON h.id = a.id AND valid_from <= event_ts AND (is_current OR event_ts < valid_to)
