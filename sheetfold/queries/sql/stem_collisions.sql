WITH $inbox_job
SELECT * FROM collisions
