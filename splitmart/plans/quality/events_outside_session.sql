SELECT event_id, session_id, event_ts, session_start_ts, session_end_ts,
       if(event_ts < session_start_ts, 'before', 'after') AS side,
       if(side = 'before', date_diff('microsecond', event_ts, session_start_ts),
          date_diff('microsecond', session_end_ts, event_ts)) / 1e6 AS seconds_outside
FROM shop_events JOIN shop_sessions USING (session_id)
WHERE event_ts < session_start_ts OR event_ts > session_end_ts
