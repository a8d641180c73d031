SELECT user_id, trim(experiment_name, {{white_space}}) AS experiment_id,
       trim(variant, {{white_space}}) AS variant, assignment_ts
FROM experiment_assignments
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY assignment_seq) = 1
