WITH records AS (
    SELECT line_id,
           CASE feed WHEN 'products' THEN product_id IS NULL
                     WHEN 'sessions' THEN session_id IS NULL
                     WHEN 'events' THEN event_ts IS NULL OR user_id IS NULL OR session_id IS NULL
                     ELSE user_id IS NULL END AS lacks_key,
           feed = 'assignments' AND line_id > min(line_id) OVER (PARTITION BY feed, user_id)
               AS is_repeat
    FROM {{landed_records}}
)
SELECT line_id, feed, file_name, line_no,
       CASE WHEN status <> 'record' THEN status
            WHEN lacks_key THEN 'missing_key'
            WHEN is_repeat THEN 'repeated_assignment' END AS reason,
       line
FROM {{parsed_lines}} LEFT JOIN records USING (line_id)
WHERE reason <> 'header'
