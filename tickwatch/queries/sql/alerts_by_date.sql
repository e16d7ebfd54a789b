WITH $selected
SELECT event_dt, count(*) AS alerts FROM selected GROUP BY event_dt
