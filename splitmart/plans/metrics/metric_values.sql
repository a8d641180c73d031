-- Each exposed user's value of each scorecard metric. Without users, the metrics stand alone.
SELECT variant, metric, metric_role,
       [purchased, add_to_cart, revenue, bounce, avg_session_duration_seconds, retained_7d][place]
           AS value
FROM (VALUES (1, 'purchase_conversion_rate', 'primary'),
             (2, 'add_to_cart_rate', 'secondary'),
             (3, 'revenue_per_user', 'secondary'),
             (4, 'bounce_rate', 'guardrail'),
             (5, 'avg_session_duration', 'guardrail'),
             (6, 'd7_retention', 'guardrail')) AS metrics(place, metric, metric_role)
LEFT JOIN {{build_user_outcomes}} ON true
