WITH $inbox_job
SELECT * FROM results
