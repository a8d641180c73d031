SELECT DISTINCT user_id, 'pdp_redesign_experiment' AS experiment_name,
       ('0x' || md5(experiment_name || ':' || user_id)[1:8])::BIGINT AS hash_bucket,
       if(hash_bucket / 2 ** 32 < 0.5, 'control', 'treatment') AS variant
FROM shop_users
WHERE user_id IS NOT NULL
