SELECT date_trunc('hour', processing_time) AS hour_start, count(*) AS ticks, min(delay) AS min_lag,
    quantile_disc(delay, 0.5) AS p50_lag, quantile_disc(delay, 0.95) AS p95_lag,
    quantile_disc(delay, 0.99) AS p99_lag, max(delay) AS max_lag,
    count(*) FILTER (delay > 10800) AS over_three_hours
FROM (SELECT *, (epoch_us(processing_time) - epoch_us(event_ts)) / 1e6 AS delay FROM raw_events)
WHERE event_ts IS NOT NULL GROUP BY hour_start
