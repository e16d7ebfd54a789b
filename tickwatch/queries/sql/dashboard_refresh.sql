WITH $selected,
leader AS (SELECT id FROM selected WHERE id IS NOT NULL GROUP BY id ORDER BY count(*) DESC, id LIMIT 1)
SELECT count(*) AS total_alerts, (FROM leader) AS most_alerted_id,
    coalesce(
        (SELECT min(symbol) FROM raw_events WHERE id = (FROM leader)),
        (FROM leader)::VARCHAR,
        '—'
    ) AS most_alerted_symbol,
    coalesce(max(z_score), 0) AS highest_z, count(DISTINCT id) AS coins_flagged
FROM selected
