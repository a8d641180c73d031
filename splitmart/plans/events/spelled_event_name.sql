-- An expression: the row's event_type in clean spelling, before aliases.
replace(lower(regexp_replace(
    coalesce(event_type, ''), '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g')), ' ', '_')
