WITH numbers AS (SELECT *, price AS number FROM raw_events),
$number_texts
SELECT event_id, id, event_ts, event_dt,
    sha256(concat_ws('||', id, number_text, event_ts::TIMESTAMP)) AS expected_event_id,
    event_ts::DATE AS expected_dt, event_id <> expected_event_id AS wrong_id,
    event_dt IS DISTINCT FROM expected_dt AS wrong_date
FROM number_texts WHERE wrong_id OR wrong_date
