WITH RECURSIVE held AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS slots
    FROM (
        SELECT DISTINCT id, time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot
        FROM raw_alerts WHERE id IS NOT NULL
    )
),
partners AS (
    SELECT a.id, b.id AS partner_id, count(*) / (a.slots + b.slots - count(*)) AS similarity
    FROM held a JOIN held b ON b.slot = a.slot AND b.id <> a.id
    GROUP BY a.id, b.id, a.slots, b.slots HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY similarity DESC, b.id) = 1
),
links AS (SELECT id, partner_id FROM partners UNION SELECT partner_id, id FROM partners),
reach AS (
    SELECT id, slots, id AS other FROM held
    UNION
    SELECT r.id, slots, partner_id FROM reach r JOIN links l ON l.id = r.other
)
SELECT id, slots, partner_id, similarity, min(other) AS group_id, count(*) AS group_coins
FROM reach LEFT JOIN partners USING (id)
GROUP BY ALL
