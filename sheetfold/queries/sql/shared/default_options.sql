options AS (
    SELECT false AS exact_case, '_' AS joiner, true AS hide_after_null,
           32767.5 AS too_large, true AS copy_old_header
),
families(prefix, family) AS (VALUES ('RAI', 'RAISE'), ('CAL', 'CALL'), ('BET', 'BET'))
