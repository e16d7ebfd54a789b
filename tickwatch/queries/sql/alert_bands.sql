SELECT alert_id, id, event_ts, mean - 2.5 * std AS band_low, mean + 2.5 * std AS band_high,
    mean - 12.5 * std AS axis_low, mean + 12.5 * std AS axis_high, z_score > 2.5 AS is_anomaly,
    CASE WHEN isfinite(curr_price) AND curr_price <> mean
        THEN if(curr_price > mean, 'up', 'down')
    END AS direction
FROM raw_alerts WHERE isfinite(mean) AND isfinite(std) AND isfinite(z_score)
