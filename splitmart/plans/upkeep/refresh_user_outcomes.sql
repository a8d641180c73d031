SELECT outcomes.*,
       CASE WHEN earlier_ts IS NULL THEN 'new'
            WHEN earlier_ts <> exposure_ts THEN 'moved'
            WHEN touched THEN 'recomputed'
            ELSE 'kept' END AS refresh_state
FROM {{build_user_outcomes}} outcomes
JOIN (
    SELECT user_id,
           min(event_ts) FILTER (event_name = 'view_product' AND received_ts < DATE '2023-07-01')
               AS earlier_ts,
           bool_or(received_ts >= DATE '2023-07-01') AS touched
    FROM {{clean_events}}
    GROUP BY user_id
) USING (user_id)
