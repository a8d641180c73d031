SELECT variant, day_no::INTEGER AS day_no, count(*) AS users,
       count(*) FILTER (list_contains(active_days, day_no)) AS retained_users,
       retained_users / users AS retention_rate
FROM (
    SELECT variant, user_id,
           list(DISTINCT date_diff('microsecond', exposure_ts, event_ts) // 86400000000)
               AS active_days,
           unnest(range(29)) AS day_no
    FROM {{exposed_events}}
    WHERE variant IS NOT NULL AND event_ts >= exposure_ts
    GROUP BY variant, user_id
)
GROUP BY variant, day_no
