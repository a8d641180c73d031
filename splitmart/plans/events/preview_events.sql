SELECT (row_number() OVER (ORDER BY event_id, received_ts))::INTEGER AS sort_order, *
FROM shop_events
QUALIFY sort_order <= 5
