WITH $topic_objects, $quotes, $number_texts, $decoded, $topic_ticks, $scores
SELECT a.id, a.event_id, a.event_ts, a.curr_val, history_size,
    list(h.curr_val ORDER BY h.seq) AS past_vals, list(h.event_ts ORDER BY h.seq) AS past_timestamps,
    'percent_change_1h' AS metric_name, mean, std, z_score, a.event_id AS alert_id,
    a.event_ts::DATE AS event_dt
FROM scores a
JOIN numbered h ON h.id = a.id AND h.seq BETWEEN a.seq - history_size AND a.seq - 1
WHERE z_score > 2
GROUP BY ALL
