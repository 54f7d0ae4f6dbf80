WITH $inbox_job
SELECT sheet_id, stem, categorised, measure, figures::INT[] AS slots FROM vectors
