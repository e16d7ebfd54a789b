-- Judges `ticks`, each against the earlier ones of its trial and coin within its `width`.
numbered AS MATERIALIZED (
    SELECT *, epoch_us(event_ts) AS us, epoch_us(event_ts) - epoch_us(width) AS oldest_us,
        row_number() OVER (PARTITION BY trial, id ORDER BY event_ts, event_id, curr_val) AS seq
    FROM ticks
),
baselines AS (
    SELECT t.trial, t.id, t.seq, t.event_id, t.event_ts, t.curr_val,
        count(h.seq) AS history_size,
        avg(h.curr_val) AS mean,
        CASE WHEN min(h.curr_val) = max(h.curr_val) THEN 0 ELSE stddev_pop(h.curr_val) END AS std
    FROM numbered t
    LEFT JOIN numbered h
        ON h.trial = t.trial AND h.id = t.id AND h.seq < t.seq AND h.us >= t.oldest_us
    GROUP BY ALL
),
scores AS MATERIALIZED (
    SELECT *,
        CASE WHEN history_size > 10 THEN if(std > 0, abs(curr_val - mean) / std, 0) END AS z_score
    FROM baselines
)
