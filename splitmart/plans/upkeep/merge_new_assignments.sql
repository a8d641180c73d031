WITH old AS (FROM {{first_assignments}}),
landed AS (SELECT * EXCLUDE line_id FROM {{stage_assignments}})
SELECT old.*, false AS inserted, coalesce(old.variant <> landed.variant, false) AS conflicting
FROM old LEFT JOIN landed USING (user_id)
UNION ALL
SELECT *, true, false FROM landed ANTI JOIN old USING (user_id)
