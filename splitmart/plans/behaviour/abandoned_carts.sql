WITH clean AS MATERIALIZED (FROM {{clean_events}} WHERE product_id IS NOT NULL)
SELECT user_id, session_id, product_id, carts.variant, last_added_ts,
       min(event_ts) FILTER (event_name = 'purchase' AND event_ts >= last_added_ts)
           AS later_purchase_ts
FROM (
    SELECT user_id, session_id, product_id, variant, max(event_ts) AS last_added_ts
    FROM clean
    WHERE event_name = 'add_to_cart'
    GROUP BY ALL
) carts
JOIN (SELECT user_id, product_id, event_name, event_ts FROM clean) USING (user_id, product_id)
GROUP BY ALL
HAVING (later_purchase_ts < last_added_ts + INTERVAL 24 HOUR) IS NOT TRUE
