WITH $inbox_job
SELECT sheet_id, nullif(COLUMNS('^(id|valeur)'), '')
FROM results
WHERE row_kind <> 'copied'
