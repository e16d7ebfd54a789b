WITH $data_files
SELECT file_path,
    CASE WHEN file_path NOT IN (SELECT file_path FROM output_files) THEN 'vanished'
        WHEN table_name IS NULL THEN 'ignored'
        WHEN file_path IN (SELECT file_path FROM loaded_files) THEN 'loaded'
        WHEN data_lines = 0 THEN 'empty'
        ELSE 'new'
    END AS status,
    table_name, event_dt, data_lines
FROM (SELECT file_path FROM output_files UNION SELECT file_path FROM loaded_files)
LEFT JOIN data_files USING (file_path)
