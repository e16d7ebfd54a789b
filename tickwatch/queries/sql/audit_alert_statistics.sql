WITH $parsed_alerts,
recomputed AS (
    SELECT *, list_min(prices) = list_max(prices) AS flat,
        if(flat, prices[1], list_avg(prices)) AS m, if(flat, 0, list_stddev_pop(prices)) AS s,
        if(flat, 0, abs(curr_price - m) / s) AS z
    FROM parsed_alerts
)
SELECT alert_id, id, event_ts, z_score,
    CASE WHEN curr_price IS NULL OR past_prices IS NULL OR past_timestamps IS NULL
            THEN 'missing_values'
        WHEN NOT readable THEN 'unreadable_history'
        WHEN len(prices) <> len(times) THEN 'length_mismatch'
        WHEN len(prices) <= 10 THEN 'short_history'
        WHEN NOT isfinite(mean) OR abs(mean - m) > 0.001 * s THEN 'wrong_mean'
        WHEN NOT isfinite(std) OR abs(std - s) > 0.001 * s THEN 'wrong_std'
        WHEN NOT isfinite(z_score) OR NOT isfinite(z) OR abs(z_score - z) > 0.001 * z THEN 'wrong_z'
    END AS problem
FROM recomputed WHERE problem IS NOT NULL
