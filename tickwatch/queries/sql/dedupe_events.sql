SELECT *, count(*) OVER w AS copies, count(DISTINCT processing_time) OVER w AS sightings
FROM raw_events
WINDOW w AS (PARTITION BY event_id)
QUALIFY row_number() OVER (
    w ORDER BY processing_time, id, price, event_ts, percent_change_1h, percent_change_24h,
        volume_24h, volume_change_24h, name, symbol, event_dt
) = 1
