WITH old AS (
    SELECT user_id, min(COLUMNS(* EXCLUDE user_id)) AS "\0"
    FROM shop_users
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
landed AS (FROM {{stage_users}} QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)),
merged AS (
    SELECT user_id,
           coalesce(landed.signup_ts, old.signup_ts) AS signup_ts,
           coalesce(landed.country, old.country) AS country,
           coalesce(landed.device_type, old.device_type) AS device_type,
           coalesce(landed.is_new_user, old.is_new_user) AS is_new_user
    FROM old FULL JOIN landed USING (user_id)
)
SELECT *, CASE WHEN user_id NOT IN (SELECT user_id FROM old) THEN 'inserted'
               WHEN user_id IN (SELECT user_id FROM (FROM merged EXCEPT FROM old)) THEN 'updated'
               ELSE 'unchanged' END AS merge_action
FROM merged
