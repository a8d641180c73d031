SELECT 'loaded' AS batch_name, * FROM shop_events
UNION ALL BY NAME
SELECT 'landed' AS batch_name, event_id, event_ts, user_id, session_id, product_id, event_type,
       price_paid, quantity, discount_amount, properties, device_type
FROM {{landed_records}}
WHERE feed = 'events'
