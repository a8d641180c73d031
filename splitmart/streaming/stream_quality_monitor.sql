SELECT date_trunc('hour', received_ts) AS hour_start, count(*) AS row_count,
       count(*) FILTER (event_ts IS NULL OR user_id IS NULL OR session_id IS NULL) AS unusable_rows,
       count(*) - count(users.user_id) AS bad_user_refs,
       count(product_id) - count(products.product_id) AS bad_product_refs,
       count(*) FILTER (event_type = 'purchase' AND amounts < 3) AS incomplete_purchases,
       count(*) FILTER (event_type IS DISTINCT FROM 'purchase' AND amounts > 0)
           AS stray_purchase_fields,
       max(date_diff('microsecond', event_ts, received_ts)) / 1e6 AS max_delay_seconds
FROM (SELECT *, list_count([price_paid, quantity, discount_amount]) AS amounts FROM shop_events)
LEFT JOIN (SELECT DISTINCT user_id FROM shop_users) users USING (user_id)
LEFT JOIN (SELECT DISTINCT product_id FROM shop_products) products USING (product_id)
GROUP BY hour_start
