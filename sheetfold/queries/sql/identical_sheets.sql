SELECT sheet_id, min(sheet_id) OVER same AS first_sheet_id, count(*) OVER same AS n_copies,
       len(content) AS n_rows
FROM (SELECT sheet_id, list_sort(list([id, $cells])) AS content FROM sheet_rows GROUP BY sheet_id)
WINDOW same AS (PARTITION BY content)
QUALIFY n_copies > 1
