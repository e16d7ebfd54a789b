WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS copy, id, epoch_us(event_ts) AS us, price, percent_change_1h
    FROM raw_events WHERE id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price) AND price > 0
),
errors AS (
    SELECT t.id, abs(t.percent_change_1h - 100 * (t.price / b.price - 1)) AS miss
    FROM points t
    LEFT JOIN points b ON b.id = t.id AND b.us BETWEEN t.us - 3720000000 AND t.us - 3480000000
    WHERE isfinite(t.percent_change_1h)
    QUALIFY row_number() OVER (
        PARTITION BY t.copy ORDER BY abs(t.us - 3600000000 - b.us), b.us, b.price
    ) = 1
)
SELECT id, count(*) AS ticks, count(miss) AS compared, count(*) FILTER (miss > 0.1) AS disagreeing,
    disagreeing / nullif(compared, 0) AS disagree_share
FROM errors GROUP BY id
