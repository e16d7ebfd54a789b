SELECT alert_id, a.event_id, a.id, a.event_ts, z_score, e.event_id IS NOT NULL AS matched, name,
    symbol, price, volume_24h
FROM raw_alerts a LEFT JOIN raw_events e ON e.event_id = a.event_id AND e.event_ts = a.event_ts
