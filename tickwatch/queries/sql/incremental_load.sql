WITH $data_files, $file_rows,
final_rows AS (
    SELECT 'raw_events' AS table_name, event_dt, event_id, false AS added FROM raw_events
    UNION ALL SELECT 'raw_alerts', event_dt, event_id, false FROM raw_alerts
    UNION ALL SELECT 'raw_events', event_dt, event_id, true
        FROM file_events ANTI JOIN loaded_files USING (file_path)
    UNION ALL SELECT 'raw_alerts', event_dt, event_id, true
        FROM file_alerts ANTI JOIN loaded_files USING (file_path)
)
SELECT table_name, event_dt, count(*) FILTER (NOT added) AS rows_before,
    count(*) FILTER (added) AS rows_added, count(*) AS rows_after,
    count(DISTINCT event_id) AS distinct_events
FROM final_rows GROUP BY ALL
