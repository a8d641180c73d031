SELECT 'shop_products' AS table_name, product_id AS row_id, 'base_price' AS column_name
FROM shop_products WHERE base_price < 0
UNION ALL
SELECT 'shop_sessions', session_id, 'session_end_ts'
FROM shop_sessions WHERE session_end_ts < session_start_ts
UNION ALL SELECT 'shop_events', event_id, 'price_paid' FROM shop_events WHERE price_paid < 0
UNION ALL SELECT 'shop_events', event_id, 'quantity' FROM shop_events WHERE quantity <= 0
UNION ALL
SELECT 'shop_events', event_id, 'discount_amount' FROM shop_events WHERE discount_amount < 0
