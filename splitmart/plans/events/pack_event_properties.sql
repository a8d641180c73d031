SELECT event_id, event_name,
       '{' || concat_ws(',', '"product_id":' || product_id,
                        '"quantity":' || if(event_name = 'purchase', quantity, NULL),
                        '"variant":' || to_json(variant)) || '}' AS packed
FROM {{clean_events}}
WHERE event_name IN ('view_product', 'add_to_cart', 'begin_checkout', 'purchase')
