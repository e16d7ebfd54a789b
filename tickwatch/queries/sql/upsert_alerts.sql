WITH $data_files, $file_rows
SELECT * EXCLUDE (metric_name, file_path, modified_at, line_number),
    if(alert_id IN (SELECT alert_id FROM raw_alerts), 'replaced', 'inserted') AS action
FROM file_alerts
WHERE alert_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY alert_id ORDER BY modified_at DESC, file_path DESC, line_number DESC
) = 1
UNION ALL BY NAME
SELECT *, 'kept' AS action
FROM raw_alerts ANTI JOIN file_alerts USING (alert_id)
QUALIFY row_number() OVER (
    PARTITION BY alert_id
    ORDER BY z_score DESC, event_id, id, event_ts, curr_price, past_prices, past_timestamps, mean,
        std, event_dt
) = 1
