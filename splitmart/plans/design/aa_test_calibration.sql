WITH subjects AS (
    SELECT cohort::INTEGER AS cohort, purchased,
           if(md5('aa' || cohort || ':' || user_id) < '8', 'control', 'treatment') AS variant
    FROM range(1, 101) AS trials(cohort) LEFT JOIN {{build_user_outcomes}} ON variant = 'control'
)
SELECT cohort AS trial, control_users, treatment_users, lift, z_score, p_value,
       coalesce(p_value < 0.05, false) AS significant
FROM {{conversion_tests}}
