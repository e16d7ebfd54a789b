WITH $data_files, $file_rows
SELECT * EXCLUDE (file_path, modified_at, line_number) FROM file_alerts
