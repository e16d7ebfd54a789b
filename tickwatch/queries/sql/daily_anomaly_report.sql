WITH $data_files, $file_rows,
strongest AS (
    FROM file_alerts
    WHERE event_dt = DATE '2025-03-16' AND id IS NOT NULL AND event_id IS NOT NULL
        AND isfinite(z_score)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY z_score DESC, event_id, event_ts, curr_price, mean, std
    ) = 1
)
SELECT a.id, event_id, a.event_ts, name, symbol, price, curr_price, mean, std, z_score,
    mean - 2.5 * std AS band_low, mean + 2.5 * std AS band_high,
    mean - 12.5 * std AS axis_low, mean + 12.5 * std AS axis_high, z_score > 2.5 AS is_anomaly
FROM strongest a LEFT JOIN file_events USING (event_id, event_dt)
ORDER BY a.id, name, symbol, price LIMIT 10
