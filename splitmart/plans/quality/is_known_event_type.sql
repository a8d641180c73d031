-- An expression: whether the warehouse accepts the row's event_type.
event_type IN ('session_start', 'view_home', 'search', 'view_product',
               'add_to_cart', 'begin_checkout', 'purchase', 'logout')
