SELECT user_id, signup_ts, signup_ts <= TIMESTAMP '2023-01-31' AS in_new_cohort
FROM shop_users
WHERE user_id IS NOT NULL
