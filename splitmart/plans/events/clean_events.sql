SELECT event_id, event_ts, user_id, session_id, product_id,
       {{clean_event_name}} AS event_name,
       coalesce(price_paid, 0)::DECIMAL(10, 2) AS price_paid,
       coalesce(quantity, 1) AS quantity,
       discount_amount, properties, variant, experiment_id,
       if(event_name = 'purchase',
          coalesce(price_paid, 0)::DECIMAL(22, 2) * coalesce(quantity, 1) - discount_amount,
          0)::DECIMAL(22, 2) AS net_revenue,
       event_ts::DATE AS dt, received_ts
FROM shop_events LEFT JOIN {{first_assignments}} USING (user_id)
WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
