-- Every line of the five feeds with its unquoted fields, or null where its quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
       ) END AS fields
FROM landing_lines
WHERE feed IN ('users', 'products', 'sessions', 'assignments', 'events')
