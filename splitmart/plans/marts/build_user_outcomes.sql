WITH clean AS MATERIALIZED (FROM {{clean_events}}), visits AS (FROM shop_sessions)
SELECT * FROM {{outcomes_of_events}}
