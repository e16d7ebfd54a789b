WITH rates AS (
    SELECT event_ts::DATE AS day, id, count(DISTINCT event_id) AS events,
        count(DISTINCT a.event_id) AS alerted_events, alerted_events / events AS alert_rate
    FROM raw_events LEFT JOIN (SELECT DISTINCT event_id FROM raw_alerts) a USING (event_id)
    WHERE id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY day, id
)
SELECT *, rank() OVER (PARTITION BY day ORDER BY alert_rate DESC) AS day_rank FROM rates
