-- An expression: whether the row's properties are JSON. DuckDB alone would also let trailing
-- commas, NaN and Infinity pass.
json_valid(properties) AND NOT regexp_matches(
    regexp_replace(properties, '"([^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
