WITH $data_files, $file_rows,
candidates AS (
    SELECT *, false AS incoming FROM raw_events
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_path, modified_at, line_number), true AS incoming
    FROM file_events WHERE event_id IS NOT NULL
)
SELECT * EXCLUDE (incoming),
    CASE WHEN bool_and(incoming) OVER (PARTITION BY event_id) THEN 'inserted'
        WHEN incoming THEN 'updated' ELSE 'kept'
    END AS action
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY processing_time DESC, incoming, id, price, event_ts, percent_change_1h,
        percent_change_24h, volume_24h, volume_change_24h, name, symbol, event_dt
) = 1
