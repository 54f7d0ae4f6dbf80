WITH $inbox_job
SELECT sheet_id, lower(id) AS id,
       count(*) FILTER (row_kind = 'header') AS n_header,
       count(*) FILTER (row_kind = 'packed') AS n_packed,
       count(*) FILTER (row_kind = 'copied') AS n_copied
FROM results
GROUP BY sheet_id, lower(id)
HAVING count(*) > 1
