-- An expression: the decision on the row's test.
if(lift > 0 AND p_value < 0.05, 'ship', 'do_not_ship')
