-- The typed records of all feeds, side by side.
SELECT line_id, feed, list(name) AS header,
       (max(value) FILTER (name = 'user_id'))::BIGINT AS user_id,
       (max(value) FILTER (name = 'signup_ts'))::TIMESTAMP AS signup_ts,
       (max(value) FILTER (name = 'country')) AS country,
       (max(value) FILTER (name = 'device_type')) AS device_type,
       (max(value) FILTER (name = 'is_new_user'))::BOOLEAN AS is_new_user,
       (max(value) FILTER (name = 'product_id'))::BIGINT AS product_id,
       (max(value) FILTER (name = 'category')) AS category,
       (max(value) FILTER (name = 'base_price'))::DECIMAL(10, 2) AS base_price,
       (max(value) FILTER (name = 'experiment_name')) AS experiment_name,
       (max(value) FILTER (name = 'variant')) AS variant,
       (max(value) FILTER (name = 'assignment_ts'))::TIMESTAMP AS assignment_ts,
       (max(value) FILTER (name = 'session_id'))::BIGINT AS session_id,
       (max(value) FILTER (name = 'session_start_ts'))::TIMESTAMP AS session_start_ts,
       (max(value) FILTER (name = 'session_end_ts'))::TIMESTAMP AS session_end_ts,
       (max(value) FILTER (name = 'event_id'))::BIGINT AS event_id,
       (max(value) FILTER (name = 'event_ts'))::TIMESTAMP AS event_ts,
       (max(value) FILTER (name = 'event_type')) AS event_type,
       (max(value) FILTER (name = 'price_paid'))::DECIMAL(10, 2) AS price_paid,
       (max(value) FILTER (name = 'quantity'))::INTEGER AS quantity,
       (max(value) FILTER (name = 'discount_amount'))::DECIMAL(10, 2) AS discount_amount,
       (max(value) FILTER (name = 'properties')) AS properties
FROM {{landed_values}}
GROUP BY line_id, feed
