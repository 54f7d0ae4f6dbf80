WITH $staging,
staged AS (SELECT sheet_id, count(*) AS n_staged, count(id) AS n_ids FROM staged_rows GROUP BY ALL),
counts AS (
    SELECT *,
           (SELECT count(*) FROM sheet_rows r WHERE r.sheet_id = s.sheet_id) AS n_before,
           (SELECT count(*) FROM staged_firsts f WHERE f.sheet_id = s.sheet_id) AS n_distinct,
           (SELECT count(*) FROM staged_additions a WHERE a.sheet_id = s.sheet_id) AS n_added
    FROM staged s
)
SELECT sheet_id, n_before, n_staged, n_staged - n_ids AS n_null_id,
       n_ids - n_distinct AS n_repeated, n_distinct - n_added AS n_existing,
       n_added, n_before + n_added AS n_after
FROM counts
