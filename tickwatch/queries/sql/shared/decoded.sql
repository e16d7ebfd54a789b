decoded AS MATERIALIZED (
    SELECT * EXCLUDE (number, number_text),
        sha256(concat_ws('||', id, number_text, event_ts::TIMESTAMP)) AS event_id,
        event_ts::DATE AS event_dt
    FROM number_texts
)
