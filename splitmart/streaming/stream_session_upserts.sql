SELECT *,
       date_diff('microsecond', session_start_ts, session_end_ts) / 1e6 AS session_duration_seconds,
       count(*) OVER (PARTITION BY session_id) AS report_count
FROM shop_sessions
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY session_end_ts DESC NULLS LAST, session_start_ts, user_id, device_type
) = 1
