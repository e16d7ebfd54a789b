WITH RECURSIVE uses AS (
    SELECT DISTINCT id, nullif(symbol, '') AS symbol FROM raw_events WHERE id IS NOT NULL
),
reach AS (
    SELECT id, id AS other FROM uses
    UNION
    SELECT r.id, b.id FROM reach r JOIN uses a ON a.id = r.other JOIN uses b ON b.symbol = a.symbol
)
SELECT r.id, min(other) AS group_id, count(DISTINCT other) AS group_coins,
    count(DISTINCT symbol) AS group_symbols
FROM reach r JOIN uses u ON u.id = r.other
GROUP BY r.id
