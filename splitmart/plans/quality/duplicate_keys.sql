WITH keyed AS (
    SELECT 'shop_users' AS table_name, user_id AS key_id, NULL::VARCHAR AS experiment_name,
           json_array(signup_ts, country, device_type, is_new_user) AS content
    FROM shop_users
    UNION ALL
    SELECT 'shop_products', product_id, NULL, json_array(category, base_price) FROM shop_products
    UNION ALL
    SELECT 'shop_sessions', session_id, NULL,
           json_array(user_id, session_start_ts, session_end_ts, device_type)
    FROM shop_sessions
    UNION ALL
    SELECT 'experiment_assignments', user_id, experiment_name, json_array(variant, assignment_ts)
    FROM experiment_assignments
    WHERE experiment_name IS NOT NULL
    UNION ALL
    SELECT 'shop_events', event_id, NULL,
           json_array(event_ts, user_id, session_id, product_id, event_type,
                      price_paid, quantity, discount_amount, properties)
    FROM shop_events
)
SELECT table_name, key_id, experiment_name,
       count(*) AS row_count, count(DISTINCT content) AS version_count
FROM keyed
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
