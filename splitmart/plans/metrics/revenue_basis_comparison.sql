SELECT variant, count(DISTINCT user_id) AS users, count(*) FILTER (counts) AS purchases,
       count(*) FILTER (counts AND net_revenue IS NULL) AS unpriced_purchases,
       coalesce(sum(net_revenue) FILTER (counts), 0)::DOUBLE AS unit_price_revenue,
       coalesce(sum(price_paid) FILTER (counts), 0)::DOUBLE AS line_total_revenue,
       unit_price_revenue / nullif(line_total_revenue, 0) AS revenue_ratio
FROM (SELECT *, in_window AND event_name = 'purchase' AS counts FROM {{exposed_events}})
WHERE variant IS NOT NULL
GROUP BY variant
