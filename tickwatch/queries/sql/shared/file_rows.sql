-- Splits `data_files` into `cells`, and gathers these into `file_events` and `file_alerts`.
file_lines AS (
    SELECT *,
        [
            if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM (
        SELECT file_path, modified_at, folder, event_dt, string_split(lines[1], ',') AS headings,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM data_files
    )
    WHERE line_number > 1 AND line <> ''
),
cells AS MATERIALIZED (
    SELECT *, if(raw IN ('', 'None', 'nan'), NULL, raw) AS as_text,
        if(regexp_full_match(raw, '[+-]?\d+'), try_cast(raw AS BIGINT), NULL) AS as_whole,
        CASE WHEN regexp_full_match(raw, '[\d.eE+-]+') AND isfinite(try_cast(raw AS DOUBLE))
            THEN try_cast(raw AS DOUBLE)
        END AS as_number,
        CASE WHEN regexp_full_match(raw, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(raw AS TIMESTAMPTZ)
        END AS as_time
    FROM (
        SELECT file_path, modified_at, folder, event_dt, line_number,
            len(fields) = len(headings) AS fits,
            unnest(headings) AS heading, unnest(fields) AS raw
        FROM file_lines
    )
),
file_events AS (
    SELECT
        max(as_text) FILTER (heading = 'event_id') AS event_id,
        max(as_whole) FILTER (heading = 'id') AS id,
        max(as_text) FILTER (heading = 'name') AS name,
        max(as_text) FILTER (heading = 'symbol') AS symbol,
        max(as_number) FILTER (heading = 'price') AS price,
        max(as_time) FILTER (heading = 'event_ts') AS event_ts,
        max(as_number) FILTER (heading = 'volume_24h') AS volume_24h,
        max(as_number) FILTER (heading = 'volume_change_24h') AS volume_change_24h,
        max(as_number) FILTER (heading = 'percent_change_1h') AS percent_change_1h,
        max(as_number) FILTER (heading = 'percent_change_24h') AS percent_change_24h,
        max(as_time) FILTER (heading = 'processing_time') AS processing_time,
        event_dt, file_path, modified_at, line_number
    FROM cells WHERE folder = 'raw_output' GROUP BY ALL
),
file_alerts AS (
    SELECT
        max(as_text) FILTER (heading = 'alert_id') AS alert_id,
        max(as_text) FILTER (heading = 'event_id') AS event_id,
        max(as_whole) FILTER (heading = 'id') AS id,
        max(as_time) FILTER (heading = 'event_ts') AS event_ts,
        max(as_number) FILTER (heading IN ('curr_price', 'curr_val')) AS curr_price,
        max(as_text) FILTER (heading IN ('past_prices', 'past_vals')) AS past_prices,
        max(as_text) FILTER (heading = 'past_timestamps') AS past_timestamps,
        max(as_number) FILTER (heading = 'mean') AS mean,
        max(as_number) FILTER (heading = 'std') AS std,
        max(as_number) FILTER (heading = 'z_score') AS z_score,
        event_dt,
        max(as_text) FILTER (heading = 'column_name_for_val_tracked') AS metric_name,
        file_path, modified_at, line_number
    FROM cells WHERE folder = 'alerts' GROUP BY ALL
)
