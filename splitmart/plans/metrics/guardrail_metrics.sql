SELECT variant, avg(bounce) AS bounce_rate,
       avg(avg_session_duration_seconds) AS avg_session_duration, avg(retained_7d) AS d7_retention
FROM {{build_user_outcomes}}
WHERE variant IS NOT NULL
GROUP BY variant
