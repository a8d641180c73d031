SELECT variant, count(*) AS buyers, avg(wait) AS mean_seconds,
       quantile_cont(wait, 0.5) AS p50_seconds, quantile_cont(wait, 0.9) AS p90_seconds,
       quantile_cont(wait, 0.99) AS p99_seconds
FROM (
    SELECT variant, user_id, min(date_diff('microsecond', exposure_ts, event_ts)) / 1e6 AS wait
    FROM {{exposed_events}}
    WHERE variant IS NOT NULL AND in_window AND event_name = 'purchase'
    GROUP BY ALL
)
GROUP BY variant
