WITH $data_files,
headers AS (
    SELECT folder, lines[1] AS header, count(*) AS files, sum(data_lines)::BIGINT AS data_lines,
        min(modified_at) AS first_seen, max(modified_at) AS last_seen
    FROM data_files WHERE lines[1] <> '' GROUP BY ALL
),
compared AS (
    SELECT *, list_sort(list_distinct(string_split(header, ','))) AS actual,
        if(
            folder = 'alerts',
            ['alert_id', 'curr_price', 'event_id', 'event_ts', 'id', 'mean', 'past_prices',
                'past_timestamps', 'std', 'z_score'],
            ['event_id', 'event_ts', 'id', 'name', 'percent_change_1h', 'percent_change_24h',
                'price', 'processing_time', 'symbol', 'volume_24h', 'volume_change_24h']
        ) AS expected
    FROM headers
)
SELECT folder, header, files, data_lines,
    coalesce(array_to_string([c FOR c IN expected IF c NOT IN actual], ','), '') AS missing_columns,
    coalesce(array_to_string([c FOR c IN actual IF c NOT IN expected], ','), '') AS unknown_columns,
    first_seen, last_seen
FROM compared
