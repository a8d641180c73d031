WITH clean AS MATERIALIZED (FROM {{clean_events}} WHERE product_id IS NOT NULL)
SELECT user_id, session_id, product_id, checkout.event_ts AS checkout_ts,
       min(other.event_ts) FILTER (
           other.event_name = 'purchase'
           AND other.event_ts BETWEEN checkout.event_ts AND checkout.event_ts + INTERVAL 30 MINUTE
       ) AS purchase_ts,
       purchase_ts IS NOT NULL AS completed
FROM clean checkout JOIN clean other USING (user_id, session_id, product_id)
WHERE checkout.event_name = 'begin_checkout'
GROUP BY user_id, session_id, product_id, checkout_ts
