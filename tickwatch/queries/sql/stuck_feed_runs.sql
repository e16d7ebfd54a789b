WITH $stored_ticks,
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY id ORDER BY event_ts, curr_val)
            - row_number() OVER (PARTITION BY id, curr_val ORDER BY event_ts) AS run
    FROM (SELECT DISTINCT id, event_ts, curr_val FROM ticks)
)
SELECT id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS quotes,
    curr_val AS stuck_value
FROM runs GROUP BY id, curr_val, run HAVING quotes > 10
