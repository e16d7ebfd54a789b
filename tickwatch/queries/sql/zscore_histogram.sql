WITH studied AS (FROM raw_events),
$rolling,
extent AS (
    SELECT if(min(zscore) = max(zscore), 0.5, 0) AS margin, min(zscore) - margin AS low,
        (max(zscore) + margin - low) / 100 AS width
    FROM rolling_scores HAVING count(zscore) > 0
)
SELECT bin, low + (bin + 0.5) * width AS bin_center, count(zscore) AS ticks
FROM (SELECT *, unnest(range(100))::INT AS bin FROM extent)
LEFT JOIN rolling_scores
    ON zscore >= low + bin * width AND (bin = 99 OR zscore < low + (bin + 1) * width)
GROUP BY ALL
