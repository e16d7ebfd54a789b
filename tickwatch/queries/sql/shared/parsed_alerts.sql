parsed_alerts AS (
    SELECT *,
        [
            if(isfinite(try_cast(item AS DOUBLE)), try_cast(item AS DOUBLE), NULL)
            FOR item IN if(trim(price_items) = '', [], string_split(price_items, ','))
        ] AS prices,
        [
            CASE WHEN regexp_full_match(item, '\s*\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\s*')
                THEN try_cast(trim(item) AS TIMESTAMPTZ)
            END
            FOR item IN if(trim(time_items) = '', [], string_split(time_items, ','))
        ] AS times,
        coalesce(list_count(prices) = len(prices) AND list_count(times) = len(times), false)
            AS readable
    FROM (
        SELECT *,
            if(trim(past_prices) LIKE '[%]', trim(past_prices)[2:-2], NULL) AS price_items,
            if(trim(past_timestamps) LIKE '[%]', trim(past_timestamps)[2:-2], NULL) AS time_items
        FROM raw_alerts
    )
)
