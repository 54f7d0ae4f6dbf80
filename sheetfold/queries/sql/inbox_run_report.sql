WITH $inbox_job,
result_sizes AS (
    SELECT sheet_id, count(*) AS n_result, count(*) = count(DISTINCT lower(id)) AS result_key_unique
    FROM results
    GROUP BY sheet_id
)
SELECT sheet_id, row_number() OVER (ORDER BY sheet_id) AS run_order, status, reason,
       n_input, n_result, result_key_unique
FROM verdicts LEFT JOIN result_sizes USING (sheet_id)
