SELECT *
FROM (
    SELECT 'shop_sessions' AS table_name, session_id AS row_id, user_id FROM shop_sessions
    UNION ALL
    SELECT 'experiment_assignments', assignment_seq, user_id FROM experiment_assignments
)
ANTI JOIN shop_users USING (user_id)
WHERE user_id IS NOT NULL
