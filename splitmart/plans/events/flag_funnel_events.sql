SELECT event_id, user_id, event_name,
       event_name = 'view_product' AS is_view,
       event_name = 'add_to_cart' AS is_add_to_cart,
       event_name = 'begin_checkout' AS is_begin_checkout,
       event_name = 'purchase' AS is_purchase
FROM {{clean_events}}
