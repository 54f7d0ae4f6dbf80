$default_options,
job_sheets AS ($inbox_sheets),
job_rows AS (FROM sheet_rows),
job_dictionary AS (FROM id_dictionary),
$job_steps
