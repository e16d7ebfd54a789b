WITH $topic_objects, $quotes, $number_texts, $decoded,
$prompt_scores,
alerted AS (SELECT *, event_ts::DATE AS event_dt FROM prompt_scores WHERE z_score > 2),
volumes AS (SELECT event_dt, id, count(*) AS events FROM decoded GROUP BY ALL)
SELECT event_dt, id, volumes.events, count(*) OVER coin_day AS alerts,
    count(*) FILTER (z_score >= 3) OVER coin_day AS severe_alerts,
    event_id, event_ts, curr_val, past_vals, past_timestamps, mean, std, z_score
FROM alerted JOIN volumes USING (event_dt, id)
WINDOW coin_day AS (PARTITION BY event_dt, id)
QUALIFY row_number() OVER (coin_day ORDER BY z_score DESC, event_id, curr_val) = 1
