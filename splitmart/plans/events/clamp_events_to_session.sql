SELECT event_id, session_id, event_ts,
       if(event_ts > session_end_ts, session_end_ts, event_ts) AS clamped_ts,
       coalesce(event_ts > session_end_ts, false) AS was_clamped
FROM {{attach_session_bounds}}
