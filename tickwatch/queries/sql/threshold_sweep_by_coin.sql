WITH studied AS (FROM raw_events),
$rolling
SELECT id, threshold, count(*) AS total_rows, count(*) FILTER (abs(zscore) > threshold) AS flagged,
    flagged / total_rows AS flagged_share
FROM (SELECT *, unnest([2.0, 2.5, 3.0, 3.5])::DOUBLE AS threshold FROM rolling_scores)
GROUP BY id, threshold
