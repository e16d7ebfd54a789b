centred AS (
    SELECT id, curr_val - avg(curr_val) OVER w AS c, count(*) OVER w AS ticks,
        row_number() OVER (w ORDER BY event_ts, event_id, curr_val) AS seq
    FROM ticks
    WINDOW w AS (PARTITION BY id)
    QUALIFY min(curr_val) OVER w < max(curr_val) OVER w
),
sums AS (
    SELECT a.id, (b.seq - a.seq)::INT AS lag, a.ticks, sum(a.c * b.c) AS products
    FROM centred a JOIN centred b ON b.id = a.id AND b.seq BETWEEN a.seq AND a.seq + 72
    GROUP BY ALL
),
correlations AS (
    SELECT id, lag, ticks, products / first(products) OVER (PARTITION BY id ORDER BY lag) AS acf
    FROM sums
),
autocorrelations AS (
    SELECT *,
        if(lag = 0, 0, 1.959964 * sqrt((1 + 2 * (
            SELECT coalesce(sum(acf * acf), 0) FROM correlations s
            WHERE s.id = c.id AND s.lag BETWEEN 1 AND c.lag - 1
        )) / ticks)) AS band
    FROM correlations c
)
