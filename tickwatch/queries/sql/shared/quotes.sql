-- Types the fields of `objects`, and offers the price to `number_texts`.
numbers AS (
    SELECT * EXCLUDE (coin, quote), coin IS NOT NULL AS readable,
        CASE WHEN json_type(coin, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(coin ->> 'id' AS BIGINT)
        END AS id,
        if(json_type(coin, '$.name') = 'VARCHAR', coin ->> 'name', NULL) AS name,
        if(json_type(coin, '$.symbol') = 'VARCHAR', coin ->> 'symbol', NULL) AS symbol,
        try_cast(json_extract(quote, 'price')::VARCHAR AS DOUBLE) AS price,
        CASE WHEN regexp_full_match(
            quote ->> 'last_updated', '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)'
        ) THEN try_cast(quote ->> 'last_updated' AS TIMESTAMPTZ) END AS event_ts,
        try_cast(json_extract(quote, 'volume_24h')::VARCHAR AS DOUBLE) AS volume_24h,
        try_cast(json_extract(quote, 'volume_change_24h')::VARCHAR AS DOUBLE) AS volume_change_24h,
        try_cast(json_extract(quote, 'percent_change_1h')::VARCHAR AS DOUBLE) AS percent_change_1h,
        try_cast(json_extract(quote, 'percent_change_24h')::VARCHAR AS DOUBLE) AS percent_change_24h,
        price AS number
    FROM objects
)
