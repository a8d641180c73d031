-- An expression: the clean name of the row's event_type.
CASE {{spelled_event_name}}
    WHEN 'checkout_start' THEN 'begin_checkout'
    WHEN 'checkout_begin' THEN 'begin_checkout'
    WHEN 'addtocart' THEN 'add_to_cart'
    WHEN 'pdp' THEN 'pdp_view'
    ELSE {{spelled_event_name}}
END
