WITH subjects AS (
    SELECT variant, purchased,
           unnest([['country', country], ['device_type', device_type],
                   ['is_new_user', is_new_user::VARCHAR]]) AS cohort
    FROM {{build_user_outcomes}}
    LEFT JOIN (
        SELECT user_id, min(COLUMNS(* EXCLUDE user_id)) AS "\0" FROM shop_users GROUP BY user_id
    ) USING (user_id)
    WHERE variant IN ('control', 'treatment')
)
SELECT cohort[1] AS dimension, cohort[2] AS segment, * EXCLUDE cohort FROM {{conversion_tests}}
