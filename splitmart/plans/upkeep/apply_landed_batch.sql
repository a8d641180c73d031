WITH old_events AS MATERIALIZED (FROM {{clean_events}}),
new_events AS MATERIALIZED (FROM {{clean_csv_events}}),
new_visits AS MATERIALIZED (FROM {{stage_sessions}}),
clean AS MATERIALIZED (
    SELECT events.* EXCLUDE (variant, experiment_id), arms.variant, arms.experiment_id
    FROM ((FROM old_events ANTI JOIN new_events USING (event_id))
          UNION ALL BY NAME FROM new_events) events
    LEFT JOIN {{merge_new_assignments}} arms USING (user_id)
),
visits AS (
    (FROM shop_sessions ANTI JOIN new_visits USING (session_id)) UNION ALL BY NAME FROM new_visits
),
exposed AS (
    SELECT user_id, first(session_id ORDER BY event_ts, event_id, session_id) AS exposure_session_id
    FROM clean WHERE event_name = 'view_product' GROUP BY user_id
)
SELECT * REPLACE (coalesce(avg_session_duration_seconds, 0) AS avg_session_duration_seconds),
       user_id NOT IN (SELECT user_id FROM old_events WHERE event_name = 'view_product')
           AS newly_exposed
FROM {{outcomes_of_events}} JOIN exposed USING (user_id)
