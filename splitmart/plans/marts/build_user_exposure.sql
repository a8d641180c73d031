SELECT experiment_id, user_id, variant, event_ts AS exposure_ts, session_id AS exposure_session_id
FROM {{clean_events}}
WHERE event_name = 'view_product'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, session_id) = 1
