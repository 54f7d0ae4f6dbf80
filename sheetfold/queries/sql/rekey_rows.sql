WITH $inbox_job
SELECT sheet_id, id, name, $spread_cells FROM mapped
