SELECT user_id, session_id, session_start_ts,
       date_diff('microsecond', session_start_ts, session_end_ts) / 1e6 AS session_duration_seconds,
       exposure_ts
FROM shop_sessions JOIN {{build_user_exposure}} USING (user_id)
WHERE session_id IS NOT NULL
  AND session_start_ts >= exposure_ts AND session_start_ts < exposure_ts + INTERVAL 7 DAY
