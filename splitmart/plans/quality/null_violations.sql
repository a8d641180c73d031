WITH records AS (
    SELECT 'shop_users' AS table_name, user_id AS row_id, to_json(t) AS content FROM shop_users t
    UNION ALL SELECT 'shop_products', product_id, to_json(t) FROM shop_products t
    UNION ALL SELECT 'shop_sessions', session_id, to_json(t) FROM shop_sessions t
    UNION ALL
    SELECT 'experiment_assignments', assignment_seq, to_json(t) FROM experiment_assignments t
    UNION ALL
    SELECT 'shop_events', event_id, to_json(t)
    FROM (SELECT event_id, event_ts, user_id, session_id, event_type FROM shop_events) t
)
SELECT table_name, row_id, column_name
FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM records)
WHERE json_extract_string(content, column_name) IS NULL
