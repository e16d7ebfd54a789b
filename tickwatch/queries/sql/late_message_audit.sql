WITH $topic_objects, $quotes,
delays AS (
    SELECT id, event_ts,
        max(event_ts) OVER (
            ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
        ) AS front
    FROM numbers WHERE event_ts IS NOT NULL
)
SELECT allowed_minutes, count(event_ts) AS messages,
    count(*) FILTER (front > event_ts + to_minutes(allowed_minutes)) AS late_messages,
    count(DISTINCT id) FILTER (front > event_ts + to_minutes(allowed_minutes)) AS coins_affected,
    late_messages / nullif(messages, 0) AS late_share
FROM (SELECT unnest([5, 15, 60, 180, 360, 1440]) AS allowed_minutes)
LEFT JOIN delays ON true
GROUP BY allowed_minutes
