WITH $inbox_job
SELECT sheet_id, name, measure, n_rows, n_values, mean, lowest, highest, rounded::INT AS rounded
FROM means
