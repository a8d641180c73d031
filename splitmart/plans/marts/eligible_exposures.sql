SELECT experiment_id, user_id, variant, event_ts AS exposure_ts, session_id AS exposure_session_id,
       count(*) OVER (PARTITION BY user_id) AS eligible_events
FROM {{clean_events}}
WHERE event_name = 'view_product' AND dt BETWEEN DATE '2023-06-01' AND DATE '2023-06-21'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, session_id) = 1
