SELECT dt,
       count(*) FILTER (received_ts < TIMESTAMP '2023-07-01') AS rows_before,
       count(*) FILTER (received_ts >= TIMESTAMP '2023-07-01') AS rows_added,
       count(*) AS rows_after,
       coalesce(sum(net_revenue), 0)::DOUBLE AS revenue_after
FROM (
    FROM {{clean_events}}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
)
GROUP BY dt
