WITH strongest AS (
    FROM raw_alerts WHERE id IS NOT NULL AND isfinite(z_score)
    QUALIFY row_number() OVER (
        PARTITION BY event_dt, id ORDER BY z_score DESC, event_id, event_ts, curr_price
    ) = 1
)
SELECT a.event_dt, a.id, a.event_id, a.event_ts, curr_price, z_score,
    e.event_id IS NOT NULL AS matched, name, symbol, price, volume_24h
FROM strongest a LEFT JOIN raw_events e ON e.event_id = a.event_id AND e.event_dt = a.event_dt
