SELECT date_trunc('hour', event_ts) AS hour_start, variant,
       count(*) FILTER (on_time) AS on_time_events, count(*) FILTER (NOT on_time) AS late_events,
       count(*) FILTER (on_time AND event_name = 'view_product') AS view_count,
       count(*) FILTER (on_time AND event_name = 'add_to_cart') AS cart_count,
       count(*) FILTER (on_time AND event_name = 'begin_checkout') AS checkout_count,
       count(*) FILTER (on_time AND event_name = 'purchase') AS purchase_count,
       coalesce(sum(net_revenue) FILTER (on_time), 0)::DOUBLE AS revenue
FROM (SELECT *, received_ts <= event_ts + INTERVAL 2 HOUR AS on_time FROM {{clean_events}})
GROUP BY ALL
