WITH $inbox_job,
missing AS (
    SELECT id_key, count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_rows
    FROM data_rows ANTI JOIN names USING (id_key)
    GROUP BY id_key
)
SELECT missing.id_key AS id, names.id_key AS dictionary_id, name, n_sheets, n_rows
FROM missing JOIN names ON trim(missing.id_key, E' \t\r\n') = trim(names.id_key, E' \t\r\n')
QUALIFY names.id_key = min(names.id_key) OVER (PARTITION BY missing.id_key)
