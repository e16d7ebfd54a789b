WITH $data_files, $file_rows,
studied AS (FROM file_events),
$rolling
SELECT threshold, count(*) FILTER (abs(zscore) > threshold) AS flagged,
    (SELECT count(*) FROM studied) AS total_rows, count(zscore) AS scored_rows,
    flagged / nullif((SELECT count(*) FROM studied), 0) AS flagged_share,
    kurtosis_pop(zscore) AS excess_kurtosis
FROM (SELECT unnest([2.0, 2.5, 3.0, 3.5])::DOUBLE AS threshold)
LEFT JOIN rolling_scores ON true
GROUP BY threshold
