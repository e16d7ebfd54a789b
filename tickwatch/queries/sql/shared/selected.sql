selected AS (SELECT * FROM raw_alerts WHERE isfinite(z_score) AND z_score >= 3)
