SELECT session_id, event_id, event_ts, session_start_ts, session_end_ts
FROM shop_events
LEFT JOIN (
    SELECT session_id, min(session_start_ts) AS session_start_ts,
           max(session_end_ts) AS session_end_ts
    FROM shop_sessions
    GROUP BY session_id
) USING (session_id)
