SELECT * EXCLUDE avg_session_duration_seconds FROM {{build_user_outcomes}}
