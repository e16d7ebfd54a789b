WITH ranges AS (
    SELECT id, min(price) AS price_min, max(price) AS price_max,
        if(price_min = price_max, 0.1 * price_min, 0.3 * (price_max - price_min)) AS padding
    FROM raw_events WHERE id IS NOT NULL AND isfinite(price) GROUP BY id
)
SELECT id, price_min, price_max, price_min - padding AS axis_low, price_max + padding AS axis_high
FROM ranges
