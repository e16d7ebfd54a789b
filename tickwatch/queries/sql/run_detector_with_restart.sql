WITH $topic_objects, $quotes, $number_texts, $decoded, $topic_ticks, $scores
SELECT event_dt, events, count(z_score) AS alerts, count(DISTINCT id) AS coins_flagged,
    max(z_score) AS max_z
FROM (SELECT event_dt, count(*) AS events FROM decoded GROUP BY event_dt)
LEFT JOIN (FROM scores WHERE z_score > 2) ON event_ts::DATE = event_dt
GROUP BY ALL
