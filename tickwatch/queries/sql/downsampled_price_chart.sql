WITH points AS (
    SELECT id, event_ts, price, epoch_us(event_ts)::HUGEINT AS us,
        min(us) OVER (PARTITION BY id) AS first_us, max(us) OVER (PARTITION BY id) AS last_us
    FROM raw_events WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price)
)
SELECT id,
    if(first_us = last_us, 0, least(199, 200 * (us - first_us) // (last_us - first_us)))::INT
        AS bucket,
    count(*) AS points,
    min(price) AS low, first(event_ts ORDER BY price, event_ts) AS low_ts,
    max(price) AS high, first(event_ts ORDER BY price DESC, event_ts) AS high_ts
FROM points GROUP BY ALL
