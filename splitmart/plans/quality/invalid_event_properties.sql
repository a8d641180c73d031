SELECT event_id, properties FROM shop_events WHERE NOT {{has_json_properties}}
