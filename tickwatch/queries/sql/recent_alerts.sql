WITH $selected
SELECT
    (row_number() OVER (
        ORDER BY event_ts DESC, event_id, symbol, name, a.z_score, curr_price, mean, std
    ))::INT AS position,
    event_ts, symbol, name, round_even(curr_price, 4) AS price_at_alert,
    round_even(mean, 4) AS window_mean, round_even(std, 4) AS window_std,
    round_even(a.z_score, 4) AS z_score
FROM selected a LEFT JOIN (SELECT DISTINCT id, name, symbol FROM raw_events) USING (id)
QUALIFY position <= 50
