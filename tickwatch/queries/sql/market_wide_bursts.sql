WITH $stored_ticks, $scores
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS slot_start, count(DISTINCT id) AS coins_judged,
    count(DISTINCT id) FILTER (z_score > 2) AS coins_alerting,
    coins_alerting / coins_judged AS alert_share,
    coins_alerting >= 3 AND 2 * coins_alerting >= coins_judged AS is_burst
FROM scores WHERE z_score IS NOT NULL GROUP BY slot_start
