WITH subjects AS (SELECT metric AS cohort, variant, value FROM {{metric_values}})
SELECT * RENAME (cohort AS metric) FROM {{mean_tests}}
