WITH subjects AS MATERIALIZED (
    SELECT {own: cohort, other: arms.experiment_name, arm: arms.variant} AS cohort,
           exposed.variant, purchased AS value
    FROM {{planned_conversions}} exposed JOIN {{arms_per_experiment}} arms USING (user_id)
    WHERE exposed.variant IN ('control', 'treatment') AND arms.variant IN ('control', 'treatment')
),
lifts AS MATERIALIZED (SELECT unnest(cohort), lift, std_error AS error FROM {{mean_tests}})
SELECT * EXCLUDE z_score, {{two_sided_p}} AS p_value
FROM (
    SELECT own AS experiment_name, other AS other_experiment,
           (SELECT count(*) FROM subjects
            WHERE cohort.own = pairs.own AND cohort.other = pairs.other) AS users,
           c.lift AS lift_in_control, t.lift AS lift_in_treatment, t.lift - c.lift AS interaction,
           sqrt(c.error ^ 2 + t.error ^ 2) AS std_error,
           interaction / nullif(std_error, 0) AS z_score
    FROM (SELECT a.experiment_name AS own, b.experiment_name AS other
          FROM experiment_plans a, experiment_plans b WHERE own <> other) pairs
    LEFT JOIN (FROM lifts WHERE arm = 'control') c USING (own, other)
    LEFT JOIN (FROM lifts WHERE arm = 'treatment') t USING (own, other)
)
