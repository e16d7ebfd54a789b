WITH $selected
SELECT event_dt, count(*) AS alerts, count(DISTINCT id) AS coins_flagged,
    max(z_score) AS highest_z, max(event_ts) AS latest_ts
FROM selected GROUP BY event_dt
