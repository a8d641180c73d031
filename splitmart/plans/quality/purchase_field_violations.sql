SELECT event_id, event_type, price_paid, quantity, discount_amount,
       if(event_type = 'purchase', 'incomplete_purchase', 'stray_purchase_fields') AS violation
FROM shop_events
WHERE if(event_type = 'purchase',
         price_paid IS NULL OR quantity IS NULL OR discount_amount IS NULL,
         coalesce(price_paid, quantity, discount_amount) IS NOT NULL)
