rolling AS (
    SELECT id, event_id, event_ts, v,
        row_number() OVER (
            PARTITION BY id ORDER BY event_ts, event_id NULLS FIRST, percent_change_1h NULLS FIRST
        ) AS seq
    FROM (SELECT *, if(isfinite(percent_change_1h), percent_change_1h, NULL) AS v FROM studied)
    WHERE id IS NOT NULL AND event_ts IS NOT NULL
),
rolling_scores AS (
    SELECT *, (v - rolling_mean) / nullif(rolling_std, 0) AS zscore
    FROM (
        SELECT *,
            CASE WHEN count(v) OVER w = 12 THEN avg(v) OVER w END AS rolling_mean,
            CASE WHEN count(v) OVER w = 12
                THEN if(min(v) OVER w = max(v) OVER w, 0, stddev_samp(v) OVER w)
            END AS rolling_std
        FROM rolling
        WINDOW w AS (PARTITION BY id ORDER BY seq ROWS 11 PRECEDING)
    )
)
