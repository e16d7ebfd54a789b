-- Judges each admitted tick of `decoded` against the part of its last hour that arrived before it.
arrivals AS MATERIALIZED (
    SELECT msg_partition, msg_offset, id, event_id, event_ts, percent_change_1h AS curr_val,
        epoch_us(event_ts) AS us,
        row_number() OVER (ORDER BY received_at, msg_partition, msg_offset) AS turn
    FROM decoded
    WHERE id IS NOT NULL AND isfinite(percent_change_1h)
        AND event_ts >= received_at - INTERVAL 3 HOUR
),
prompt_baselines AS (
    SELECT t.turn, count(*) AS history_size, avg(h.curr_val) AS mean,
        if(min(h.curr_val) = max(h.curr_val), 0, stddev_pop(h.curr_val)) AS std,
        list(h.curr_val ORDER BY h.event_ts, h.event_id, h.curr_val) AS past_vals,
        list(h.event_ts ORDER BY h.event_ts) AS past_timestamps
    FROM arrivals t
    JOIN arrivals h ON h.id = t.id AND h.turn < t.turn AND h.us BETWEEN t.us - 3600000000 AND t.us
    GROUP BY t.turn
),
prompt_scores AS MATERIALIZED (
    SELECT *,
        CASE WHEN history_size > 10 THEN if(std > 0, abs(curr_val - mean) / std, 0) END AS z_score
    FROM arrivals LEFT JOIN prompt_baselines USING (turn)
)
