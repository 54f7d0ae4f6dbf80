WITH $inbox_job
SELECT sheet_id, id, $spread_cells FROM mapped
