WITH checked AS (
    SELECT a.copy, alert_id, a.event_id, a.id, a.event_ts, a.event_dt, curr_price,
        count(e.event_id) AS candidates,
        list(e.price) FILTER (e.id IS NOT DISTINCT FROM a.id AND e.event_ts = a.event_ts) AS prices
    FROM (SELECT *, row_number() OVER () AS copy FROM raw_alerts) a
    LEFT JOIN raw_events e ON e.event_id = a.event_id
    GROUP BY ALL
)
SELECT alert_id, event_id, id, event_ts, event_dt,
    CASE WHEN candidates = 0 THEN 'no_event'
        WHEN prices IS NULL THEN 'other_coin_or_time'
        WHEN NOT list_contains(prices, curr_price) THEN 'other_price'
    END AS problem,
    candidates
FROM checked WHERE problem IS NOT NULL
