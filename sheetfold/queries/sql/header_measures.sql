WITH $inbox_job
SELECT sheet_id, measure_no, measure, is_family, source_columns FROM measures
