WITH RECURSIVE members AS (SELECT DISTINCT session_id, user_id, variant FROM {{clean_events}}),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM members a JOIN members b USING (session_id)
    WHERE a.user_id <> b.user_id
),
reached(user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (user_id)
)
SELECT user_id, cluster_id, count(*) OVER together AS cluster_users, variant,
       coalesce(bool_or(variant = 'control') OVER together
                AND bool_or(variant = 'treatment') OVER together, false) AS mixed_arms
FROM (SELECT user_id, min(origin) AS cluster_id FROM reached GROUP BY user_id)
JOIN (SELECT DISTINCT user_id, variant FROM members) USING (user_id)
WINDOW together AS (PARTITION BY cluster_id)
