SELECT user_id, session_id, event_id, event_ts, event_name, exposure_ts
FROM {{exposed_events}}
WHERE session_id = exposure_session_id
