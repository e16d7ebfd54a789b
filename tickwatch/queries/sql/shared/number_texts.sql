-- Writes column `number` of `numbers` the way that event ids and history lists do.
number_texts AS (
    SELECT * EXCLUDE (plain, digits, power),
        CASE WHEN number = 0 OR (abs(number) >= 0.001 AND abs(number) < 1e7) THEN number::VARCHAR
            WHEN isnan(number) THEN 'NaN'
            WHEN isinf(number) THEN if(number < 0, '-Infinity', 'Infinity')
            ELSE if(number < 0, '-', '') || digits[1] || '.'
                || coalesce(nullif(digits[2:], ''), '0') || 'E' || power
        END AS number_text
    FROM (
        SELECT *, abs(number)::VARCHAR AS plain,
            trim(replace(split_part(plain, 'e', 1), '.', ''), '0') AS digits,
            CASE WHEN contains(plain, 'e') THEN split_part(plain, 'e', 2)::INT
                WHEN plain LIKE '0.%' THEN length(digits) - length(plain) + 1
                ELSE strpos(plain, '.') - 2
            END AS power
        FROM numbers
    )
)
