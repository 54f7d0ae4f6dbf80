WITH $default_options,
$staging,
job_sheets AS (FROM ($inbox_sheets) SEMI JOIN staged_additions USING (sheet_id)),
job_rows AS (FROM sheet_rows UNION ALL BY NAME FROM staged_additions),
job_dictionary AS (FROM id_dictionary),
$job_steps
SELECT * FROM results
