WITH $default_options,
job_sheets AS (
    SELECT sheet_id FROM sheet_rows GROUP BY sheet_id ORDER BY count(*) DESC, sheet_id LIMIT 1
),
job_rows AS (FROM sheet_rows SEMI JOIN job_sheets USING (sheet_id)),
job_dictionary AS (FROM id_dictionary),
$job_steps
SELECT id, $cells FROM results
