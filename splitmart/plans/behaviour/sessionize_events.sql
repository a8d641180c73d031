WITH pauses AS (
    SELECT *, (event_ts <= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts)
                           + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM {{clean_events}}
)
SELECT user_id, visit_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS event_count, count(DISTINCT session_id) AS logged_sessions
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit_no
    FROM pauses
)
GROUP BY user_id, visit_no
