-- The characters with the Unicode White_Space property, as one text.
SELECT string_agg(chr(code::INTEGER), '')
FROM range(9, 12289) AS codes(code)
WHERE code <= 13 OR code = 133 OR regexp_matches(chr(code::INTEGER), '\p{Z}')
