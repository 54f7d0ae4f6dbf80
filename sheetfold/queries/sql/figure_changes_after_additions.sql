WITH before_additions AS (
    WITH $inbox_job
    $published_figures
),
after_additions AS (
    WITH $default_options,
    job_sheets AS ($inbox_sheets),
    job_rows AS (FROM sheet_rows),
    job_dictionary AS (
        SELECT id, name FROM id_dictionary UNION ALL SELECT id, name FROM dictionary_additions
    ),
    $job_steps
    $published_figures
)
SELECT sheet_id, stem, measure, slot, b.figure AS old_average, a.figure AS new_average, CASE
    WHEN sheet_id NOT IN (SELECT sheet_id FROM after_additions) THEN 'sheet_rejected'
    WHEN sheet_id NOT IN (SELECT sheet_id FROM before_additions) THEN 'sheet_accepted'
    WHEN b.figure IS NULL THEN 'added'
    WHEN a.figure IS NULL THEN 'removed'
    ELSE 'changed' END AS change
FROM before_additions b FULL JOIN after_additions a USING (sheet_id, stem, measure, slot)
WHERE b.figure IS DISTINCT FROM a.figure
