WITH clean AS MATERIALIZED (FROM {{clean_csv_events}}),
visits AS (FROM {{stage_sessions}}),
subjects AS MATERIALIZED (SELECT 0 AS cohort, * FROM {{outcomes_of_events}})
SELECT (SELECT count(*) FROM clean) AS clean_event_rows,
       (SELECT count(*) FROM subjects) AS exposed_users,
       (SELECT sum(revenue) FROM subjects) AS total_revenue,
       (SELECT avg(coalesce(avg_session_duration_seconds, 0)) FROM subjects)
           AS mean_session_seconds,
       * EXCLUDE cohort, {{ship_decision}} AS decision
FROM {{conversion_tests}}
