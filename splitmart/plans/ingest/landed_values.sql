-- One row per record and column. The value is still text, and null unless it is readable.
WITH cells AS (
    SELECT line_id, feed, name,
           if(field IN ('', 'NA', 'NaN', 'null', 'NULL'), NULL, field) AS text
    FROM (
        SELECT line_id, feed, unnest(header) AS name, unnest(fields) AS field,
               generate_subscripts(header, 1) AS place
        FROM {{parsed_lines}}
        WHERE status = 'record'
    )
    QUALIFY row_number() OVER (PARTITION BY line_id, name ORDER BY place) = 1
)
SELECT line_id, feed, name, text, CASE
    WHEN name IN ('event_id', 'user_id', 'session_id', 'product_id') THEN if(
        regexp_full_match(bare, '[+-]?\d+(\.0+)?'),
        try_cast(split_part(bare, '.', 1) AS BIGINT)::VARCHAR, NULL)
    WHEN name IN ('base_price', 'price_paid', 'discount_amount') THEN if(
        regexp_full_match(bare, '[+-]?\d+(\.\d+)?'),
        try_cast(try_cast(bare AS DECIMAL(38, 2)) AS DECIMAL(10, 2))::VARCHAR, NULL)
    WHEN name = 'quantity' THEN if(
        regexp_full_match(bare, '[+-]?\d+(\.\d+)?'),
        try_cast(split_part(bare, '.', 1) AS INTEGER)::VARCHAR, NULL)
    WHEN name IN ('event_ts', 'signup_ts', 'assignment_ts', 'session_start_ts', 'session_end_ts')
        THEN if(bare NOT LIKE '0000%' AND regexp_full_match(
            bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'),
            try_cast(bare AS TIMESTAMP)::VARCHAR, NULL)
    WHEN name = 'is_new_user' THEN if(lower(bare) IN ('true', 'false', '1', '0'), bare, NULL)
    ELSE text END AS value
FROM (SELECT *, trim(text, {{white_space}}) AS bare FROM cells)
