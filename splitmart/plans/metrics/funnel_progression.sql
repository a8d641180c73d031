SELECT *, users / nullif(lag(users) OVER steps, 0) AS step_rate,
       users / first(users) OVER steps AS overall_rate
FROM (
    SELECT variant, unnest([1, 2, 3, 4]) AS step_no,
           unnest(['view_product', 'add_to_cart', 'begin_checkout', 'purchase']) AS step_name,
           unnest([count(*), count(*) FILTER (add_to_cart = 1),
                   count(*) FILTER (add_to_cart + begin_checkout = 2),
                   count(*) FILTER (add_to_cart + begin_checkout + purchased = 3)]) AS users
    FROM {{build_user_outcomes}}
    WHERE variant IS NOT NULL
    GROUP BY variant
)
WINDOW steps AS (PARTITION BY variant ORDER BY step_no)
