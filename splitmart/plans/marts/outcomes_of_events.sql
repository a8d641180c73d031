-- The outcome mart of the enclosing query's clean events and visits.
WITH exposure AS (
    SELECT experiment_id, user_id, variant, event_ts AS exposure_ts, session_id AS exposed_in
    FROM clean
    WHERE event_name = 'view_product'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, event_id, session_id) = 1
),
activity AS (FROM clean JOIN exposure USING (user_id)),
windowed AS (
    SELECT user_id,
           bool_or(event_name = 'add_to_cart')::INTEGER AS add_to_cart,
           bool_or(event_name = 'begin_checkout')::INTEGER AS begin_checkout,
           bool_or(event_name = 'purchase')::INTEGER AS purchased,
           coalesce(sum(net_revenue), 0)::DOUBLE AS revenue,
           count(*) AS events_in_window
    FROM activity
    WHERE event_ts >= exposure_ts AND event_ts < exposure_ts + INTERVAL 7 DAY
    GROUP BY user_id
),
depth AS (
    SELECT user_id, count(*) AS events_in_exposure_session, (count(*) <= 1)::INTEGER AS bounce
    FROM activity
    WHERE session_id = exposed_in
    GROUP BY user_id
),
lengths AS (
    SELECT user_id, avg(date_diff('microsecond', session_start_ts, session_end_ts) / 1e6)
               AS avg_session_duration_seconds
    FROM visits JOIN exposure USING (user_id)
    WHERE session_id IS NOT NULL
      AND session_start_ts >= exposure_ts AND session_start_ts < exposure_ts + INTERVAL 7 DAY
    GROUP BY user_id
)
SELECT * EXCLUDE exposed_in,
       (user_id IN (SELECT user_id FROM activity
                    WHERE event_ts >= exposure_ts + INTERVAL 7 DAY
                      AND event_ts < exposure_ts + INTERVAL 8 DAY))::INTEGER AS retained_7d
FROM exposure
JOIN windowed USING (user_id)
JOIN depth USING (user_id)
LEFT JOIN lengths USING (user_id)
