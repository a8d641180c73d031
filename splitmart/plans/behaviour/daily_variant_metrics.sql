SELECT dt, variant, count(*) AS event_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       count(DISTINCT user_id) FILTER (event_name = 'purchase') AS buyers,
       coalesce(sum(net_revenue), 0)::DOUBLE AS revenue
FROM {{clean_events}}
GROUP BY dt, variant
