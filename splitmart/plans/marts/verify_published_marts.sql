SELECT unnest(['mart_user_exposure', 'mart_user_outcomes']) AS mart, *
FROM (
    SELECT variant, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS mart_rows,
           (row_number() OVER (ORDER BY variant NULLS LAST))::INTEGER AS sort_order
    FROM {{build_user_exposure}}
    GROUP BY variant
)
