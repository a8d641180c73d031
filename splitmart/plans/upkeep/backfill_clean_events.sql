SELECT event_ts::DATE AS dt,
       if({{spelled_event_name}} = 'pdp'
              AND event_ts::DATE BETWEEN DATE '2023-06-01' AND DATE '2023-06-21',
          'view_product', {{clean_event_name}}) AS event_name,
       count(*) AS event_count, count(DISTINCT user_id) AS users
FROM shop_events
WHERE event_ts IS NOT NULL AND user_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
