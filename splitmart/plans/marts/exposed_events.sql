-- Every clean event of an exposed user, beside the exposure.
SELECT *, event_ts >= exposure_ts AND event_ts < exposure_ts + INTERVAL 7 DAY AS in_window
FROM {{clean_events}}
JOIN (SELECT user_id, exposure_ts, exposure_session_id FROM {{build_user_exposure}}) USING (user_id)
