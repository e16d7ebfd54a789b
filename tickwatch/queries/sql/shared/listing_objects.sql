bodies AS (
    SELECT response_id, fetched_at,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
        END AS body
    FROM listing_responses
),
objects AS (
    SELECT response_id, fetched_at, coin, json_extract(coin, '$.quote.USD') AS quote
    FROM (SELECT *, unnest(json_extract(body, '$.data[*]')) AS coin FROM bodies)
)
