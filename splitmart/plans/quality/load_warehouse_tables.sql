WITH users AS (
    SELECT user_id AS id, true AS has_parents,
           user_id IS NOT NULL AND signup_ts IS NOT NULL AND country IS NOT NULL
               AND device_type IN ('mobile', 'desktop') AND is_new_user IS NOT NULL AS is_valid
    FROM shop_users
),
products AS (
    SELECT product_id AS id, true AS has_parents,
           product_id IS NOT NULL AND category IS NOT NULL AND base_price >= 0 AS is_valid
    FROM shop_products
),
visits AS (
    SELECT session_id AS id, user_id IN (SELECT id FROM users WHERE is_valid) AS has_parents,
           session_id IS NOT NULL AND user_id IS NOT NULL AND session_end_ts >= session_start_ts
               AND device_type IN ('mobile', 'desktop') AS is_valid
    FROM shop_sessions
),
assignments AS (
    SELECT user_id || ' ' || experiment_name AS id,
           user_id IN (SELECT id FROM users WHERE is_valid) AS has_parents,
           user_id IS NOT NULL AND experiment_name IS NOT NULL
               AND variant IN ('control', 'treatment') AND assignment_ts IS NOT NULL AS is_valid
    FROM experiment_assignments
),
actions AS (
    SELECT event_id AS id,
           user_id IN (SELECT id FROM users WHERE is_valid)
               AND session_id IN (SELECT id FROM visits WHERE is_valid AND has_parents)
               AND (product_id IS NULL OR product_id IN (SELECT id FROM products WHERE is_valid))
               AS has_parents,
           event_ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
               AND {{is_known_event_type}}
               AND (price_paid >= 0 AND quantity > 0 AND discount_amount >= 0
                    AND {{has_json_properties}}) IS NOT FALSE AS is_valid
    FROM shop_events
),
classed AS (
    SELECT 'shop_users' AS table_name, id::VARCHAR AS id, has_parents, is_valid FROM users
    UNION ALL SELECT 'shop_products', * FROM products
    UNION ALL SELECT 'shop_sessions', * FROM visits
    UNION ALL SELECT 'experiment_assignments', * FROM assignments
    UNION ALL SELECT 'shop_events', * FROM actions
)
SELECT table_name, count(classed.table_name) AS source_rows,
       count(classed.table_name) FILTER (is_valid IS NOT TRUE) AS invalid_rows,
       count(*) FILTER (is_valid AND NOT has_parents) AS orphan_rows,
       count(*) FILTER (is_valid AND has_parents)
           - count(DISTINCT id) FILTER (is_valid AND has_parents) AS duplicate_rows,
       count(DISTINCT id) FILTER (is_valid AND has_parents) AS loaded_rows
FROM unnest(['shop_users', 'shop_products', 'shop_sessions', 'experiment_assignments',
             'shop_events']) AS names(table_name)
LEFT JOIN classed USING (table_name)
GROUP BY table_name
