SELECT user_id, event_id, event_ts, event_name, net_revenue, exposure_ts
FROM {{exposed_events}}
WHERE in_window
