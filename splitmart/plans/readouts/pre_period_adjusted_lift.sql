WITH users AS (
    SELECT user_id, variant,
           count(DISTINCT dt) FILTER (event_ts < exposure_ts) AS x,
           count(DISTINCT dt) FILTER (event_ts >= exposure_ts) AS active_days,
           bool_or(event_ts >= exposure_ts AND event_name = 'purchase')::INTEGER AS purchased
    FROM {{clean_events}}
    JOIN (SELECT user_id, exposure_ts FROM {{eligible_exposures}}) USING (user_id)
    WHERE variant IN ('control', 'treatment')
      AND event_ts >= exposure_ts - INTERVAL 14 DAY AND event_ts < exposure_ts + INTERVAL 7 DAY
    GROUP BY ALL
),
points AS (
    SELECT metric, variant, x, if(metric = 'purchased', purchased, active_days) AS y
    FROM unnest(['purchased', 'active_days']) AS metrics(metric) LEFT JOIN users ON true
),
slopes AS (
    SELECT metric, count(x) AS users, coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS theta
    FROM points
    GROUP BY metric
),
plain AS (
    WITH subjects AS (SELECT metric AS cohort, variant, y AS value FROM points)
    SELECT cohort AS metric, lift AS raw_lift, std_error AS raw_std_error FROM {{mean_tests}}
),
adjusted AS (
    WITH subjects AS (
        SELECT metric AS cohort, variant, y - theta * x AS value
        FROM points JOIN slopes USING (metric)
    )
    SELECT cohort AS metric, lift AS adjusted_lift, std_error AS adjusted_std_error
    FROM {{mean_tests}}
)
SELECT * FROM slopes JOIN plain USING (metric) JOIN adjusted USING (metric)
