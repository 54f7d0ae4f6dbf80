WITH $inbox_job
SELECT sheet_id, status, reason FROM verdicts
