SELECT experiment_name, user_id, variant
FROM (
    SELECT * REPLACE (trim(experiment_name, {{white_space}}) AS experiment_name,
                      trim(variant, {{white_space}}) AS variant)
    FROM experiment_assignments
)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY experiment_name, user_id ORDER BY assignment_seq) = 1
