WITH $inbox_job
SELECT id, name, n_entries FROM repaired
