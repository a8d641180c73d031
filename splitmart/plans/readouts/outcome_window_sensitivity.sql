WITH subjects AS (
    SELECT cohort, user_id, variant, bool_or(counts)::INTEGER AS purchased,
           coalesce(sum(net_revenue) FILTER (counts), 0)::DOUBLE AS revenue
    FROM (
        SELECT *, event_name = 'purchase' AND event_ts >= exposure_ts
                      AND event_ts < exposure_ts + to_days(cohort) AS counts
        FROM unnest([1, 3, 7, 14, 28]) AS lengths(cohort) LEFT JOIN {{exposed_events}} ON true
    )
    GROUP BY ALL
)
SELECT cohort AS window_days, * EXCLUDE cohort
FROM {{conversion_tests}}
JOIN (
    SELECT cohort, avg(revenue) FILTER (variant = 'control') AS control_revenue,
           avg(revenue) FILTER (variant = 'treatment') AS treatment_revenue
    FROM subjects
    GROUP BY cohort
) USING (cohort)
