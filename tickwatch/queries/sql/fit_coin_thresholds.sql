WITH $stored_ticks, $scores, $fitted_thresholds
SELECT id, train_ticks, threshold, count(*) FILTER (NOT training) AS test_ticks,
    count(*) FILTER (NOT training AND z_score > threshold) AS test_alerts,
    count(*) FILTER (NOT training AND z_score > 2) AS default_alerts
FROM split_scores JOIN fitted_thresholds USING (id)
GROUP BY ALL
