WITH $data_files, $file_rows
SELECT DISTINCT file_path, line_number::INT AS line_number, '' AS column_name,
    'field_count' AS problem, NULL::VARCHAR AS raw_value
FROM cells WHERE folder = 'raw_output' AND NOT fits
UNION ALL
SELECT file_path, line_number::INT, heading, 'bad_value', raw
FROM cells
WHERE folder = 'raw_output' AND fits AND as_text IS NOT NULL
    AND CASE WHEN heading = 'id' THEN as_whole IS NULL
        WHEN heading IN ('event_ts', 'processing_time') THEN as_time IS NULL
        WHEN heading IN (
            'price', 'volume_24h', 'volume_change_24h', 'percent_change_1h', 'percent_change_24h'
        ) THEN as_number IS NULL
    END
