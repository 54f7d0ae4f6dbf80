WITH $loading,
before_load AS (WITH $inbox_job SELECT sheet_id, reason AS reason_before FROM verdicts),
after_load AS (
    WITH $default_options,
    job_sheets AS (FROM ($inbox_sheets) SEMI JOIN load_lines USING (sheet_id)),
    job_rows AS (FROM sheet_rows UNION ALL BY NAME FROM loaded),
    job_dictionary AS (FROM id_dictionary),
    $job_steps
    SELECT sheet_id, reason AS reason_after FROM verdicts
),
gains AS (SELECT sheet_id, count(*) AS n_added FROM loaded GROUP BY sheet_id)
SELECT sheet_id, coalesce(n_added, 0) AS n_added, reason_before, reason_after, CASE
    WHEN reason_before IS NULL AND reason_after IS NULL THEN 'still_good'
    WHEN reason_before IS NULL THEN 'broken'
    WHEN reason_after IS NULL THEN 'mended'
    ELSE 'still_bad' END AS effect
FROM before_load JOIN after_load USING (sheet_id) LEFT JOIN gains USING (sheet_id)
