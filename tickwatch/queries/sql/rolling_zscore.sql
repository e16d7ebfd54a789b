WITH studied AS (FROM raw_events),
$rolling
SELECT id, seq, event_id, event_ts, rolling_mean, rolling_std, zscore FROM rolling_scores
