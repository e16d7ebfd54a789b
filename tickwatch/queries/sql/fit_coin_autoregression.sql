WITH $stored_ticks,
pairs AS (
    SELECT id, lag(curr_val) OVER w AS x, curr_val AS y,
        event_ts < TIMESTAMPTZ '2025-03-08 00:00:00Z' AS training
    FROM ticks
    WINDOW w AS (PARTITION BY id ORDER BY event_ts, event_id, curr_val)
    QUALIFY event_ts <= lag(event_ts) OVER w + INTERVAL 10 MINUTE
),
lines AS (
    SELECT id, count(*) AS train_pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM pairs WHERE training GROUP BY id HAVING count(*) >= 20 AND min(x) < max(x)
)
SELECT id, train_pairs, intercept, slope, count(y) AS test_pairs,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS test_rmse, sqrt(avg((y - x) ** 2)) AS naive_rmse
FROM lines LEFT JOIN (FROM pairs WHERE NOT training) USING (id)
GROUP BY ALL
