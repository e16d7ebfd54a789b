labels AS (
    SELECT id, event_ts, name, symbol FROM raw_events
    WHERE id IS NOT NULL AND event_ts IS NOT NULL AND name IS NOT NULL AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, event_ts ORDER BY symbol, name) = 1
),
changes AS (
    FROM labels
    WINDOW w AS (PARTITION BY id ORDER BY event_ts)
    QUALIFY name IS DISTINCT FROM lag(name) OVER w OR symbol IS DISTINCT FROM lag(symbol) OVER w
),
label_history AS (
    SELECT id, (row_number() OVER w)::INT AS version, name, symbol, event_ts AS valid_from,
        lead(event_ts) OVER w AS valid_to, valid_to IS NULL AS is_current
    FROM changes
    WINDOW w AS (PARTITION BY id ORDER BY event_ts)
)
