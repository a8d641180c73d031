-- The test of the mean value in each cohort of the enclosing query's subjects.
SELECT * EXCLUDE z_score, {{two_sided_p}} AS p_value
FROM (
    SELECT cohort, avg(c) AS control_mean, avg(t) AS treatment_mean, avg(t) - avg(c) AS lift,
           sqrt(var_samp(c) / count(c) + var_samp(t) / count(t)) AS std_error,
           lift - 1.959963985 * std_error AS ci_low, lift + 1.959963985 * std_error AS ci_high,
           lift / nullif(std_error, 0) AS z_score
    FROM (
        SELECT cohort, if(variant = 'control', value, NULL) AS c,
               if(variant = 'treatment', value, NULL) AS t
        FROM subjects
    )
    GROUP BY cohort
)
