WITH options AS (
    SELECT true AS exact_case, '|' AS joiner, false AS hide_after_null,
           2147483647.5 AS too_large, false AS copy_old_header
),
families(prefix, family) AS (
    VALUES ('RAI', 'AGGRESSIVE'), ('BET', 'AGGRESSIVE'), ('CAL', 'PASSIVE'), ('CHE', 'PASSIVE')
),
job_sheets AS ($inbox_sheets),
job_rows AS (FROM sheet_rows),
job_dictionary AS (FROM id_dictionary),
$job_steps
SELECT * FROM results
