SELECT feed, name AS column_name,
       count(value) AS readable,
       count(*) - count(text) AS missing,
       count(text) - count(value) AS unreadable
FROM {{landed_values}}
WHERE list_contains(CASE feed
    WHEN 'users' THEN ['user_id', 'signup_ts', 'is_new_user']
    WHEN 'products' THEN ['product_id', 'base_price']
    WHEN 'sessions' THEN ['session_id', 'user_id', 'session_start_ts', 'session_end_ts']
    WHEN 'assignments' THEN ['user_id', 'assignment_ts']
    ELSE ['event_id', 'event_ts', 'user_id', 'session_id', 'product_id',
          'price_paid', 'quantity', 'discount_amount'] END, name)
GROUP BY ALL
