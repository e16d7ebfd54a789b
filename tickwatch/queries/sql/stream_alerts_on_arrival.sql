WITH $topic_objects, $quotes, $number_texts, $decoded,
$prompt_scores
SELECT msg_partition, msg_offset, id, event_id, event_ts, curr_val, history_size, mean, std, z_score
FROM prompt_scores WHERE z_score > 2
