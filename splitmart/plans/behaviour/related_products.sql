WITH views AS MATERIALIZED (
    SELECT DISTINCT user_id, session_id, product_id FROM {{clean_events}}
    WHERE event_name = 'view_product' AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM views)
SELECT a.product_id, b.product_id AS related_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER
           AS related_rank,
       count(*) AS shared_visits, a.visits AS product_visits, b.visits AS related_visits,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM views) / (a.visits * b.visits)
           AS affinity
FROM counted a JOIN counted b USING (user_id, session_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.visits, b.visits
QUALIFY related_rank <= 10
