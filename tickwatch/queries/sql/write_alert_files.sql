WITH $stored_ticks, $scores,
numbers AS (SELECT *, curr_val AS number FROM numbered),
$number_texts
SELECT a.id, a.event_id, a.event_ts, a.curr_val,
    '[' || string_agg(h.number_text, ', ' ORDER BY h.seq) || ']' AS past_vals,
    'percent_change_1h' AS column_name_for_val_tracked,
    '[' || string_agg(h.event_ts::TIMESTAMP::VARCHAR, ', ' ORDER BY h.seq) || ']' AS past_timestamps,
    history_size, mean, std, z_score, a.event_id AS alert_id, a.event_ts::DATE AS event_dt
FROM scores a
JOIN number_texts h ON h.id = a.id AND h.seq BETWEEN a.seq - history_size AND a.seq - 1
WHERE z_score > 2
GROUP BY ALL
