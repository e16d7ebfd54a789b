WITH $stored_ticks, $scores, $fitted_thresholds
SELECT id, event_id, event_ts, curr_val, history_size, mean, std, z_score, threshold
FROM split_scores JOIN fitted_thresholds USING (id)
WHERE NOT training AND z_score > threshold
