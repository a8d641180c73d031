SELECT * EXCLUDE amount,
       if(amount < 0, 0, amount)::DECIMAL(22, 2) AS line_total,
       (price_paid - line_total)::DECIMAL(22, 2) AS price_gap
FROM (
    SELECT event_id, product_id, quantity, discount_amount, price_paid, base_price,
           base_price::DECIMAL(22, 2) * quantity - discount_amount AS amount
    FROM {{clean_events}}
    LEFT JOIN (SELECT product_id, min(base_price) AS base_price FROM shop_products GROUP BY ALL)
        USING (product_id)
    WHERE event_name = 'purchase'
)
