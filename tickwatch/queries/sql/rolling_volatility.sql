WITH studied AS (FROM raw_events),
$rolling,
deviations AS (
    SELECT *,
        [
            CASE WHEN list_count(latest[-size:]) = size THEN list_stddev_samp(latest[-size:]) END
            FOR size IN [6, 12, 18, 36, 72]
        ] AS vol
    FROM (
        SELECT *, list(v) OVER (PARTITION BY id ORDER BY seq ROWS 71 PRECEDING) AS latest
        FROM rolling
    )
)
SELECT id, seq, event_id, event_ts,
    vol[1] AS vol_6, vol[2] AS vol_12, vol[3] AS vol_18, vol[4] AS vol_36, vol[5] AS vol_72
FROM deviations
