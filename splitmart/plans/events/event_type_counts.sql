SELECT event_type, event_name, event_count,
       (sum(event_count) OVER (PARTITION BY event_name))::BIGINT AS name_count,
       (row_number() OVER (ORDER BY event_count DESC, event_type NULLS LAST))::INTEGER AS sort_order
FROM (
    SELECT event_type, {{clean_event_name}} AS event_name, count(*) AS event_count
    FROM shop_events
    GROUP BY event_type
)
