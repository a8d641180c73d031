-- Each user whom a planned experiment exposed, and one row of nulls for a plan that exposed none.
WITH clean AS MATERIALIZED (FROM {{clean_events}}),
exposed AS (
    SELECT experiment_name, user_id, variant, min(event_ts) AS exposure_ts
    FROM experiment_plans
    JOIN {{arms_per_experiment}} USING (experiment_name)
    JOIN (SELECT user_id, event_name, event_ts, dt FROM clean) USING (user_id)
    WHERE event_name = eligibility_event AND dt BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT experiment_name AS cohort, user_id, variant,
       (EXISTS (FROM clean
                WHERE clean.user_id = exposed.user_id AND event_name = 'purchase'
                  AND event_ts >= exposure_ts
                  AND event_ts < exposure_ts + to_days(outcome_window_days)))::INTEGER AS purchased
FROM experiment_plans LEFT JOIN exposed USING (experiment_name)
