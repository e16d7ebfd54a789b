WITH floors AS (SELECT unnest(range(30, 101))::INT AS floor_tenths),
per_coin AS (
    SELECT floor_tenths, id, count(z_score) AS alerts
    FROM floors LEFT JOIN raw_alerts ON isfinite(z_score) AND z_score >= floor_tenths / 10
    GROUP BY ALL
)
SELECT floor_tenths, sum(alerts)::BIGINT AS total_alerts, count(id) AS coins_flagged,
    first(id ORDER BY alerts DESC, id) FILTER (id IS NOT NULL) AS most_alerted_id,
    max(alerts) FILTER (id IS NOT NULL) AS most_alerted_count
FROM per_coin GROUP BY floor_tenths
