WITH $inbox_job
SELECT sheet_id, reason, id, $cells
FROM verdicts LEFT JOIN sheet_rows USING (sheet_id)
WHERE status = 'rejected'
