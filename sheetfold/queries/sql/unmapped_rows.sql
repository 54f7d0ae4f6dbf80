WITH $inbox_job
SELECT sheet_id, id, $spread_cells FROM data_rows ANTI JOIN names USING (id_key)
