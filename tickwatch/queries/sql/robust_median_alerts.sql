WITH $stored_ticks,
histories AS (
    SELECT *, row_number() OVER w AS seq,
        list(curr_val) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS history
    FROM ticks
    WINDOW w AS (PARTITION BY id ORDER BY event_ts, event_id, curr_val)
),
centred AS (SELECT *, list_median(history) AS baseline FROM histories WHERE seq > 12),
spreads AS (SELECT *, list_median([abs(v - baseline) FOR v IN history]) AS spread FROM centred)
SELECT id, seq, event_id, event_ts, curr_val, baseline, spread,
    abs(curr_val - baseline) / (1.4826 * spread) AS score
FROM spreads WHERE spread > 0 AND score > 3.5
