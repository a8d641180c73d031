WITH orphans AS (FROM {{orphan_events}}), amounts AS (FROM {{purchase_field_violations}})
SELECT 'bad_user_refs' AS check_name, count(*) AS row_count FROM orphans WHERE bad_user
UNION ALL SELECT 'bad_session_refs', count(*) FROM orphans WHERE bad_session
UNION ALL SELECT 'bad_product_refs', count(*) FROM orphans WHERE bad_product
UNION ALL SELECT 'events_outside_session', count(*) FROM {{events_outside_session}}
UNION ALL SELECT 'incomplete_purchases', count(*) FROM amounts WHERE violation LIKE 'incomplete%'
UNION ALL SELECT 'stray_purchase_fields', count(*) FROM amounts WHERE violation LIKE 'stray%'
UNION ALL SELECT 'user_rows', count(*) FROM shop_users
UNION ALL SELECT 'product_rows', count(*) FROM shop_products
UNION ALL SELECT 'session_rows', count(*) FROM shop_sessions
UNION ALL SELECT 'event_rows', count(*) FROM shop_events
