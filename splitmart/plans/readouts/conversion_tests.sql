-- The conversion test in each cohort of the enclosing query's subjects.
SELECT * EXCLUDE margin, {{two_sided_p}} AS p_value,
       lift - margin AS ci_low, lift + margin AS ci_high
FROM (
    SELECT cohort, count(c) AS control_users, count(t) AS treatment_users,
           avg(c) AS control_rate, avg(t) AS treatment_rate, avg(t) - avg(c) AS lift,
           lift / nullif(sqrt(var_pop(coalesce(c, t))
               * (1 / nullif(count(c), 0) + 1 / nullif(count(t), 0))), 0) AS z_score,
           1.959963985 * sqrt(var_samp(c) / count(c) + var_samp(t) / count(t)) AS margin
    FROM (
        SELECT cohort, if(variant = 'control', purchased, NULL) AS c,
               if(variant = 'treatment', purchased, NULL) AS t
        FROM subjects
    )
    GROUP BY cohort
)
