WITH subjects AS (
    SELECT dt AS cohort, variant, coalesce(bought_on <= dt, false)::INTEGER AS purchased
    FROM (SELECT DISTINCT dt FROM {{clean_events}})
    LEFT JOIN (
        SELECT user_id, variant, exposure_ts::DATE AS exposed_on,
               min(dt) FILTER (in_window AND event_name = 'purchase') AS bought_on
        FROM {{exposed_events}}
        GROUP BY ALL
    ) ON exposed_on <= dt
)
SELECT * RENAME (cohort AS dt) FROM {{conversion_tests}}
