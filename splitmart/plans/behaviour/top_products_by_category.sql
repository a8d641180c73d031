SELECT product_id, category,
       (row_number() OVER (PARTITION BY category
                           ORDER BY coalesce(sum(net_revenue), 0) DESC, product_id))::INTEGER
           AS revenue_rank,
       count(*) FILTER (event_name = 'view_product') AS view_count,
       count(*) FILTER (event_name = 'add_to_cart') AS cart_count,
       count(*) FILTER (event_name = 'purchase') AS purchase_count,
       coalesce(sum(net_revenue), 0)::DOUBLE AS revenue
FROM {{clean_events}}
LEFT JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY ALL)
    USING (product_id)
WHERE product_id IS NOT NULL
GROUP BY product_id, category
HAVING purchase_count > 0
QUALIFY revenue_rank <= 10
