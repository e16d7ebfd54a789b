SELECT event_dt, count(*) AS total_rows, count(DISTINCT e) AS distinct_rows,
    count(DISTINCT event_id) AS distinct_events, count(DISTINCT id) AS coins,
    count(*) - count(id) AS no_id, count(*) - count(event_ts) AS no_time,
    count(*) - count(nullif(symbol, '')) AS no_symbol,
    count(*) - count(*) FILTER (isfinite(price) AND price > 0) AS bad_price,
    count(*) - count(*) FILTER (isfinite(percent_change_1h)) AS no_metric,
    count(id) FILTER (event_ts IS NOT NULL AND isfinite(percent_change_1h)) AS usable
FROM raw_events e GROUP BY event_dt
