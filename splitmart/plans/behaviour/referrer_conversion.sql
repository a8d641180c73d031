SELECT referrer, count(*) AS visits, count(*) FILTER (bought) AS buying_visits,
       coalesce(sum(spent), 0)::DOUBLE AS revenue, avg(bought::INTEGER) AS conversion_rate
FROM (
    SELECT first(source ORDER BY event_ts, source) FILTER (source IS NOT NULL) AS referrer,
           bool_or(event_name = 'purchase') AS bought, sum(net_revenue) AS spent
    FROM (
        SELECT *, if(event_name = 'session_start' AND {{has_json_properties}}, properties, NULL)
                      ->> 'referrer' AS source
        FROM {{clean_events}}
    )
    GROUP BY user_id, session_id
)
GROUP BY referrer
