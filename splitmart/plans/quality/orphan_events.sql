SELECT * FROM (
    SELECT event_id, user_id, session_id, product_id,
           NOT EXISTS (FROM shop_users u WHERE u.user_id = e.user_id) AS bad_user,
           NOT EXISTS (FROM shop_sessions s WHERE s.session_id = e.session_id) AS bad_session,
           product_id IS NOT NULL
               AND NOT EXISTS (FROM shop_products p WHERE p.product_id = e.product_id)
               AS bad_product
    FROM shop_events e
)
WHERE bad_user OR bad_session OR bad_product
