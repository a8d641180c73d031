-- 0.841621234 is the z below which 80% of the normal distribution lies.
SELECT control_users + treatment_users AS users, lift,
       (ci_high - ci_low) / 2 * (1 + 0.841621234 / 1.959963985) AS detectable_lift,
       ceil(users * pow(detectable_lift / nullif(lift, 0), 2))::BIGINT AS required_users
FROM {{ab_analysis}}
