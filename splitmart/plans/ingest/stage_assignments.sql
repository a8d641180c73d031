SELECT user_id,
       if(list_contains(header, 'experiment_name'),
          trim(experiment_name, {{white_space}}), 'pdp_redesign_experiment') AS experiment_id,
       trim(variant, {{white_space}}) AS variant,
       assignment_ts, line_id
FROM {{landed_records}}
WHERE feed = 'assignments' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_id) = 1
