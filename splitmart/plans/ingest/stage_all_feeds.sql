WITH files AS (
    SELECT feed, count(*) AS file_count, count(missing_columns) AS refused_files,
           sum(data_lines) AS data_lines, sum(records) AS records
    FROM {{read_csv_files}}
    GROUP BY feed
),
staged AS (
    SELECT feed, CASE feed WHEN 'users' THEN count(user_id)
                           WHEN 'products' THEN count(product_id)
                           WHEN 'sessions' THEN count(session_id)
                           ELSE count(DISTINCT user_id) END AS staged_rows
    FROM {{landed_records}}
    GROUP BY feed
)
SELECT feed, coalesce(COLUMNS(* EXCLUDE feed), 0)::BIGINT AS "\0"
FROM (VALUES ('users'), ('products'), ('assignments'), ('sessions')) AS feeds(feed)
LEFT JOIN files USING (feed)
LEFT JOIN staged USING (feed)
