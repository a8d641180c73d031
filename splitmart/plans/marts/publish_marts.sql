SELECT * REPLACE (coalesce(avg_session_duration_seconds, 0) AS avg_session_duration_seconds)
FROM {{build_user_outcomes}}
JOIN (SELECT user_id, exposure_session_id FROM {{build_user_exposure}}) USING (user_id)
