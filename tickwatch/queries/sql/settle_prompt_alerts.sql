WITH $topic_objects, $quotes, $number_texts, $decoded,
$prompt_scores,
-- The tie-break ends in the turn of arrival, which also leads back to the message.
ticks AS (
    SELECT '' AS trial, INTERVAL 1 HOUR AS width, id, event_ts, curr_val,
        {'id': arrivals.event_id, 'value': curr_val, 'turn': turn} AS event_id
    FROM arrivals
),
$scores
SELECT p.msg_partition, p.msg_offset, p.id, p.event_id, p.event_ts, p.curr_val,
    p.z_score AS prompt_z, s.z_score AS final_z,
    CASE WHEN prompt_z > 2 AND final_z > 2 THEN 'confirmed'
        WHEN prompt_z > 2 THEN 'withdrawn'
        ELSE 'missed'
    END AS outcome
FROM prompt_scores p JOIN scores s ON s.event_id.turn = p.turn
WHERE p.z_score > 2 OR s.z_score > 2
