SELECT line_id, product_id, category, base_price
FROM {{landed_records}}
WHERE feed = 'products' AND product_id IS NOT NULL
