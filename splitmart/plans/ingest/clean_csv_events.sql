SELECT line_id, event_id, event_ts, user_id, session_id, product_id,
       {{clean_event_name}} AS event_name,
       coalesce(price_paid, 0)::DECIMAL(10, 2) AS price_paid,
       coalesce(quantity, 1) AS quantity,
       discount_amount, properties, arms.variant, experiment_id,
       if(event_name = 'purchase',
          coalesce(price_paid, 0)::DECIMAL(22, 2) * coalesce(quantity, 1)
              - if(list_contains(header, 'discount_amount'), discount_amount, 0),
          0)::DECIMAL(22, 2) AS net_revenue,
       event_ts::DATE AS dt
FROM {{landed_records}}
LEFT JOIN (SELECT user_id, variant, experiment_id FROM {{stage_assignments}}) arms USING (user_id)
WHERE feed = 'events' AND event_ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
