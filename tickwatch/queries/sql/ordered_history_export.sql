SELECT row_number() OVER (ORDER BY id, event_ts, event_id, price, percent_change_1h) - 1 AS position,
    id, event_ts, event_id, price, percent_change_1h
FROM raw_events
