-- Every landed line with its file's header, the columns that the file lacks, and its status.
WITH lines AS MATERIALIZED (FROM {{landed_fields}}),
headers AS (
    SELECT feed, file_name, list_transform(fields, lambda name: CASE name
        WHEN 'UID' THEN 'user_id'
        WHEN 'created_ts' THEN 'signup_ts'
        WHEN 'geo' THEN 'country'
        WHEN 'price' THEN 'base_price'
        WHEN 'group' THEN 'variant'
        WHEN 'experiment_id' THEN 'experiment_name'
        WHEN 'event_name' THEN 'event_type'
        ELSE name END) AS header
    FROM lines
    WHERE line_no = 1
    QUALIFY row_number() OVER (PARTITION BY feed, file_name ORDER BY line_id) = 1
),
checked AS (
    SELECT *, nullif(array_to_string(list_filter(CASE feed
        WHEN 'users' THEN ['user_id']
        WHEN 'products' THEN ['product_id']
        WHEN 'sessions' THEN ['session_id']
        WHEN 'assignments' THEN ['user_id', 'variant']
        ELSE ['event_ts', 'event_type', 'session_id', 'user_id'] END,
        lambda name: NOT list_contains(coalesce(header, []), name)), ','), '') AS missing_columns
    FROM lines LEFT JOIN headers USING (feed, file_name)
)
SELECT *,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN missing_columns IS NOT NULL THEN 'refused_file'
            WHEN len(fields) = len(header) THEN 'record'
            ELSE 'malformed' END AS status
FROM checked
