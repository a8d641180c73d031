SELECT feed, file_name, missing_columns,
       count(*) FILTER (status <> 'header') AS data_lines,
       count(*) FILTER (status = 'record') AS records
FROM {{parsed_lines}}
GROUP BY ALL
