WITH $default_options,
job_sheets AS ($inbox_sheets),
job_rows AS (FROM sheet_rows),
job_dictionary AS (
    SELECT id, name FROM id_dictionary UNION ALL SELECT id, name FROM dictionary_additions
),
$job_steps,
old_names AS (
    SELECT lower(id) AS id_key,
           coalesce(min(if((SELECT count(id) > count(DISTINCT lower(id)) FROM id_dictionary),
                           name[:255], name)), '') AS name
    FROM id_dictionary
    GROUP BY lower(id)
),
affected AS (SELECT sheet_id FROM mapped ANTI JOIN old_names USING (id_key, name))
SELECT * FROM results SEMI JOIN affected USING (sheet_id)
