WITH RECURSIVE clean AS (FROM {{clean_events}} WHERE product_id IS NOT NULL),
reached AS (
    SELECT variant, user_id, session_id, product_id, 1 AS step, min(event_ts) AS since
    FROM clean
    WHERE event_name = 'view_product'
    GROUP BY ALL
    UNION ALL
    SELECT reached.variant, user_id, session_id, product_id, step + 1, min(event_ts)
    FROM reached JOIN clean USING (user_id, session_id, product_id)
    WHERE event_name = ['add_to_cart', 'begin_checkout', 'purchase'][step] AND event_ts >= since
    GROUP BY ALL
)
SELECT variant, count(*) FILTER (step = 1) AS viewed, count(*) FILTER (step = 2) AS carted,
       count(*) FILTER (step = 3) AS checked_out, count(*) FILTER (step = 4) AS purchased,
       purchased / viewed AS completion_rate
FROM reached
GROUP BY variant
