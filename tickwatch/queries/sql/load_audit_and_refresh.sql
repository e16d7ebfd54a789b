WITH $data_files, $file_rows,
all_events AS (
    SELECT event_id, id, symbol, price FROM raw_events
    UNION ALL
    SELECT event_id, id, symbol, price FROM file_events ANTI JOIN loaded_files USING (file_path)
),
all_alerts AS (
    SELECT event_id, id, z_score, event_dt FROM raw_alerts
    UNION ALL
    SELECT event_id, id, z_score, event_dt FROM file_alerts ANTI JOIN loaded_files USING (file_path)
),
picker AS (SELECT symbol, min(id) AS id FROM all_events WHERE symbol IS NOT NULL GROUP BY symbol),
ranges AS (
    SELECT id, min(price) AS low, max(price) AS high,
        if(low = high, 0.1 * low, 0.3 * (high - low)) AS padding
    FROM all_events WHERE isfinite(price) GROUP BY id
),
counts AS (
    SELECT id, count(*) AS n_alerts, count(*) - count(is_stored) AS n_orphans
    FROM all_alerts
    LEFT JOIN (SELECT DISTINCT event_id, true AS is_stored FROM all_events) USING (event_id)
    WHERE event_dt IS NOT NULL AND isfinite(z_score) AND z_score >= 3 GROUP BY id
)
SELECT symbol, row_number() OVER (ORDER BY symbol <> 'BTC', symbol) = 1 AS is_default, id,
    low - padding AS axis_low, high + padding AS axis_high,
    coalesce(n_alerts, 0) AS alerts, coalesce(n_orphans, 0) AS orphan_alerts,
    (SELECT min(event_dt) FROM all_alerts) AS min_date,
    (SELECT max(event_dt) FROM all_alerts) AS max_date,
    (SELECT max(z_score) FROM all_alerts WHERE isfinite(z_score)) AS max_z
FROM picker LEFT JOIN ranges USING (id) LEFT JOIN counts USING (id)
