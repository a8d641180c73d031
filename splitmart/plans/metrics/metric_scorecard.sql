SELECT variant, metric, metric_role, count(value) AS users, avg(value) AS metric_value
FROM {{metric_values}}
WHERE variant IS NOT NULL
GROUP BY ALL
