WITH clean AS MATERIALIZED (FROM {{clean_events}}),
searches AS (
    SELECT user_id,
           (SELECT last(if(type LIKE '%BIGINT', try_cast(value AS INTEGER), NULL) ORDER BY id)
            FROM json_each(if({{has_json_properties}}, properties, NULL))
            WHERE key = 'query_len') AS query_len,
           EXISTS (FROM clean later
                   WHERE later.user_id = clean.user_id AND later.session_id = clean.session_id
                     AND later.event_name = 'view_product' AND later.event_ts > clean.event_ts)
               AS led_to_view
    FROM clean
    WHERE event_name = 'search'
)
SELECT query_len, count(*) AS searches, count(DISTINCT user_id) AS users,
       count(*) FILTER (led_to_view) AS searches_with_view, avg(led_to_view::INTEGER) AS view_rate
FROM searches
GROUP BY query_len
