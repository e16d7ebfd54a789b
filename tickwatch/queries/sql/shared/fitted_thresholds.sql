split_scores AS (
    SELECT *, event_ts < TIMESTAMPTZ '2025-03-08 00:00:00Z' AS training
    FROM scores WHERE z_score IS NOT NULL
),
fitted_thresholds AS (
    SELECT id, count(*) FILTER (training) AS train_ticks,
        if(train_ticks >= 20, quantile_disc(z_score, 0.99) FILTER (training), 2) AS threshold
    FROM split_scores GROUP BY id
)
