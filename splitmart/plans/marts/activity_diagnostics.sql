SELECT user_id, variant, count(*) AS total_events,
       count(*) FILTER (event_ts > exposure_ts) AS events_after_exposure,
       count(DISTINCT dt) AS active_days
FROM {{exposed_events}}
GROUP BY ALL
