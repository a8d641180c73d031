WITH sizes AS (
    SELECT experiment_name, treatment_share AS s,
           count(*) FILTER (variant = 'control') AS control_users,
           count(*) FILTER (variant = 'treatment') AS treatment_users,
           nullif(control_users + treatment_users, 0) AS n
    FROM experiment_plans LEFT JOIN {{arms_per_experiment}} USING (experiment_name)
    GROUP BY experiment_name, treatment_share
),
scored AS (
    SELECT * EXCLUDE (s, n), treatment_users / n AS observed_share,
           if(s > 0 AND s < 1, (treatment_users - n * s) / sqrt(n * s * (1 - s)), NULL) AS z_score
    FROM sizes
)
SELECT *, coalesce(p_value < 0.001, false) AS mismatch
FROM (SELECT *, {{two_sided_p}} AS p_value FROM scored)
