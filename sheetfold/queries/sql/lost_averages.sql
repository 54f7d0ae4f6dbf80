WITH $inbox_job,
traced AS (
    SELECT *, arg_min(measure, measure_no) FILTER (mean IS NULL) OVER so_far AS hidden_by
    FROM means
    WINDOW so_far AS (PARTITION BY sheet_id, name_key ORDER BY measure_no)
)
SELECT sheet_id, name, measure, mean, if(rounded IS NULL, 'overflow', 'hidden') AS cause, hidden_by
FROM traced
WHERE mean IS NOT NULL AND (rounded IS NULL OR hidden_by IS NOT NULL)
