SELECT line_id, user_id, signup_ts, country, device_type, is_new_user
FROM {{landed_records}}
WHERE feed = 'users' AND user_id IS NOT NULL
