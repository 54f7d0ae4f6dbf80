WITH $inbox_job
SELECT sheet_id, id, v[1] AS v1, v[2] AS v2, v[3] AS v3, v[4] AS v4, v[5] AS v5, v[6] AS v6
FROM (SELECT row_no, list(value ORDER BY measure_no) AS v FROM row_values GROUP BY row_no)
JOIN data_rows USING (row_no)
