SELECT CASE grouping(category, country) WHEN 0 THEN 'detail' WHEN 1 THEN 'category' ELSE 'total' END
           AS grain,
       category, country, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       sum(quantity)::BIGINT AS units, coalesce(sum(net_revenue), 0)::DOUBLE AS revenue
FROM {{clean_events}}
LEFT JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY ALL)
    USING (product_id)
LEFT JOIN (SELECT user_id, min(country) AS country FROM shop_users GROUP BY ALL) USING (user_id)
WHERE event_name = 'purchase'
GROUP BY ROLLUP (category, country)
HAVING count(*) > 0
