SELECT 'shop_users' AS table_name, user_id AS row_id, 'device_type' AS column_name,
       device_type AS bad_value
FROM shop_users WHERE device_type NOT IN ('mobile', 'desktop')
UNION ALL
SELECT 'shop_sessions', session_id, 'device_type', device_type
FROM shop_sessions WHERE device_type NOT IN ('mobile', 'desktop')
UNION ALL
SELECT 'experiment_assignments', assignment_seq, 'variant', variant
FROM experiment_assignments WHERE variant NOT IN ('control', 'treatment')
UNION ALL
SELECT 'shop_events', event_id, 'event_type', event_type
FROM shop_events WHERE NOT {{is_known_event_type}}
