WITH $data_files, $file_rows,
incomplete AS (
    SELECT file_path FROM file_events ANTI JOIN raw_events USING (event_id)
    WHERE event_id IS NOT NULL
    UNION
    SELECT file_path FROM file_alerts ANTI JOIN raw_alerts USING (event_id)
    WHERE event_id IS NOT NULL
),
kept_files AS (
    SELECT file_path FROM output_files
    EXCEPT
    SELECT file_path FROM data_files
    SEMI JOIN loaded_files USING (file_path) ANTI JOIN incomplete USING (file_path)
),
paths AS (
    SELECT 'output_files' AS store, file_path FROM output_files
    UNION ALL SELECT 'loaded_files', file_path FROM loaded_files
),
entries AS (
    SELECT store,
        try_cast(regexp_extract(
            file_path, '^(?:raw_output|alerts)/event_dt=(\d{4}-\d\d-\d\d)/[^./][^/]*\.csv\z', 1
        ) AS DATE) AS event_dt,
        file_path IN (FROM kept_files) AS kept
    FROM paths
    UNION ALL SELECT 'raw_alerts', event_dt, event_dt >= '2025-03-11' FROM raw_alerts
    UNION ALL SELECT 'raw_events', event_dt,
        coalesce(event_dt, processing_time::DATE) >= '2025-03-11'
            OR event_id IN (SELECT event_id FROM raw_alerts WHERE event_dt >= '2025-03-11')
    FROM raw_events
)
SELECT store, event_dt, count(*) AS entries_before, count(*) FILTER (NOT kept) AS entries_removed,
    count(*) FILTER (kept) AS entries_after
FROM entries GROUP BY ALL
