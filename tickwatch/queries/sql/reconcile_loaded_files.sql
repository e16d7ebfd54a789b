WITH $data_files, $file_rows,
mentions AS (
    SELECT file_path, event_id, event_id IN (SELECT event_id FROM raw_events) AS is_stored
    FROM file_events
    UNION SELECT file_path, event_id, event_id IN (SELECT event_id FROM raw_alerts) FROM file_alerts
),
counts AS (
    SELECT file_path, file_path IN (SELECT file_path FROM loaded_files) AS listed,
        count(event_id) AS events, count(event_id) FILTER (is_stored) AS events_found
    FROM data_files LEFT JOIN mentions USING (file_path) GROUP BY file_path
)
SELECT *,
    CASE WHEN events = 0 THEN 'no_events'
        WHEN listed THEN if(events = events_found, 'ok', 'rows_missing')
        ELSE if(events = events_found, 'already_loaded', 'pending')
    END AS verdict
FROM counts
