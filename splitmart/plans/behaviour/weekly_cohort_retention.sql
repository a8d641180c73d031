SELECT cohort_week, ((dt - cohort_week) // 7)::INTEGER AS week_no, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / any_value(cohort_users) AS retention_rate
FROM {{clean_events}}
JOIN (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (
        SELECT user_id, date_trunc('week', min(signup_ts))::DATE AS cohort_week
        FROM shop_users
        WHERE user_id IS NOT NULL
        GROUP BY user_id
    )
) USING (user_id)
WHERE dt >= cohort_week
GROUP BY ALL
