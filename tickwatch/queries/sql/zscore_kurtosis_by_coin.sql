WITH studied AS (FROM raw_events),
$rolling
SELECT id, count(*) AS scored_rows, min(zscore) AS min_z, max(zscore) AS max_z,
    if(min_z < max_z, kurtosis_pop(zscore), NULL) AS excess_kurtosis
FROM rolling_scores WHERE zscore IS NOT NULL
GROUP BY ROLLUP (id)
