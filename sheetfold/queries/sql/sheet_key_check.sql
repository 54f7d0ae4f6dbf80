WITH $inbox_job,
repeated AS (
    SELECT sheet_id, id_key FROM all_rows WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
)
SELECT sheet_id, n_rows, n_rows - n_ids AS n_null_ids,
       (SELECT count(*) FROM repeated r WHERE r.sheet_id = k.sheet_id) AS n_repeated_ids,
       n_ids - n_distinct AS n_surplus_rows, n_headers, n_rows = n_distinct AS key_ok
FROM key_counts k
