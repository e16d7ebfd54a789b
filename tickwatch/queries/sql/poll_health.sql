WITH $listing_objects, $quotes,
outcomes AS (
    SELECT response_id, date_trunc('hour', fetched_at) AS hour_start,
        CASE WHEN body IS NULL THEN 'unreadable'
            WHEN try_cast(json_extract(body, '$.status.error_code')::VARCHAR AS DOUBLE) <> 0
                THEN 'failed'
            WHEN json_array_length(body, '$.data') > 0 THEN 'good'
            ELSE 'empty'
        END AS outcome
    FROM bodies
)
SELECT hour_start, count(DISTINCT o.response_id) AS responses,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'failed') AS failed,
    count(*) FILTER (outcome = 'empty') AS empty,
    count(DISTINCT n.response_id) AS good,
    count(n.response_id) AS records,
    count(n.response_id) - count(price) AS unpriced_records,
    count(DISTINCT id) AS coins
FROM outcomes o
LEFT JOIN numbers n ON n.response_id = o.response_id AND outcome = 'good'
GROUP BY hour_start
