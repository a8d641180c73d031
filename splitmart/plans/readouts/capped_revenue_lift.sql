WITH spenders AS (FROM {{build_user_outcomes}} WHERE variant IN ('control', 'treatment')),
subjects AS (
    SELECT cohort, variant, least(revenue, cohort) AS value
    FROM (SELECT quantile_cont(revenue, 0.99) AS cohort FROM spenders) LEFT JOIN spenders ON true
)
SELECT * RENAME (cohort AS revenue_cap) FROM {{mean_tests}}
