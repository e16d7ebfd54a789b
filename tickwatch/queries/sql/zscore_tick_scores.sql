WITH $stored_ticks, $scores
SELECT * EXCLUDE (trial, seq),
    CASE WHEN z_score IS NULL THEN 'warming_up' WHEN std = 0 THEN 'flat'
        WHEN z_score > 2 THEN 'alert' ELSE 'normal'
    END AS status
FROM scores
