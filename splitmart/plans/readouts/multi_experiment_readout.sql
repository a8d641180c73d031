WITH subjects AS (FROM {{planned_conversions}})
SELECT * RENAME (cohort AS experiment_name), {{ship_decision}} AS decision FROM {{conversion_tests}}
