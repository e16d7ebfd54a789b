WITH $parsed_alerts,
usable AS (FROM parsed_alerts WHERE readable AND len(prices) = len(times))
SELECT alert_id, id, (generate_subscripts(times, 1) - 1)::INT AS position,
    unnest(times) AS point_ts, unnest(prices) AS point_value, false AS is_current
FROM usable
UNION ALL
SELECT alert_id, id, len(times)::INT, event_ts, curr_price, true FROM usable
