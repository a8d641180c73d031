SELECT line_id, session_id, user_id, session_start_ts, session_end_ts, device_type,
       date_diff('microsecond', session_start_ts, session_end_ts) / 1e6 AS session_duration_seconds
FROM {{landed_records}}
WHERE feed = 'sessions' AND session_id IS NOT NULL
