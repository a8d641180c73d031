WITH clean AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {{clean_events}}),
touches AS MATERIALIZED (
    SELECT user_id, event_ts, event_id, if({{has_json_properties}}, properties, NULL) AS valid,
           if(json_type(valid, '$.referrer') = 'VARCHAR', valid ->> '$.referrer', NULL) AS referrer
    FROM clean WHERE event_name = 'session_start'
),
pairs AS (
    SELECT referrer, coalesce(p.net_revenue, 0)::DOUBLE AS amount,
           count(*) OVER (PARTITION BY row_no) AS n,
           row_number() OVER (PARTITION BY row_no ORDER BY t.event_ts, t.event_id, referrer)
               AS place
    FROM (FROM clean WHERE event_name = 'purchase') p
    LEFT JOIN touches t
        ON t.user_id = p.user_id
        AND t.event_ts BETWEEN p.event_ts - INTERVAL 168 HOUR AND p.event_ts
),
shares AS (
    SELECT 'first' AS model, *, 1::DOUBLE AS share FROM pairs WHERE place = 1
    UNION ALL SELECT 'last', *, 1 FROM pairs WHERE place = n
    UNION ALL SELECT 'linear', *, 1 / n FROM pairs
)
SELECT model, referrer, sum(share) AS purchases, sum(share * amount) AS revenue
FROM shares GROUP BY model, referrer
