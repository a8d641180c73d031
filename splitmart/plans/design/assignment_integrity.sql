SELECT experiment_name, sum(entries)::BIGINT AS assignment_rows, count(*) AS users,
       count(*) FILTER (entries > 1) AS repeated_users,
       count(*) FILTER (variants > 1) AS conflicting_users,
       count(*) FILTER (by_log <> by_clock) AS order_sensitive_users
FROM (
    SELECT experiment_name, user_id, count(*) AS entries, count(DISTINCT variant) AS variants,
           first(variant ORDER BY assignment_seq) AS by_log,
           first(variant ORDER BY assignment_ts NULLS LAST, assignment_seq) AS by_clock
    FROM (
        SELECT * REPLACE (trim(experiment_name, {{white_space}}) AS experiment_name,
                          trim(variant, {{white_space}}) AS variant)
        FROM experiment_assignments
    )
    WHERE user_id IS NOT NULL AND experiment_name IS NOT NULL AND variant IS NOT NULL
    GROUP BY ALL
)
GROUP BY experiment_name
