data_files AS (
    SELECT *, split_part(file_path, '/', 1) AS folder,
        if(folder = 'alerts', 'raw_alerts', 'raw_events') AS table_name,
        try_cast(regexp_extract(file_path, '=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS event_dt,
        string_split(content, chr(10)) AS lines,
        len([line FOR line IN lines[2:] IF line <> '']) AS data_lines
    FROM output_files
    WHERE regexp_full_match(file_path, '(raw_output|alerts)/event_dt=[^/]*/[^./][^/]*\.csv')
)
