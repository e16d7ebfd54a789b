objects AS (
    SELECT *, coin AS quote
    FROM (
        SELECT *,
            CASE WHEN json_valid(msg_value) THEN
                CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END
            END AS coin
        FROM topic_messages
    )
)
