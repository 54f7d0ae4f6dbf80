SELECT sheet_id, lower(id) AS id, count(*) AS n_rows,
       count(DISTINCT [$cells]) AS n_versions, min(pk) AS kept_pk
FROM staged_rows
WHERE id IS NOT NULL
GROUP BY sheet_id, lower(id)
HAVING count(*) > 1
