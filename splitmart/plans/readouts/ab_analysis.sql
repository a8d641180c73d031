WITH subjects AS (FROM range(1) AS cohorts(cohort) LEFT JOIN {{build_user_outcomes}} ON true)
SELECT * EXCLUDE cohort FROM {{conversion_tests}}
