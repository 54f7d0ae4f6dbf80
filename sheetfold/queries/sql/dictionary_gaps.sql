WITH $inbox_job,
missing AS (
    SELECT id_key, count(DISTINCT sheet_id) AS n_sheets, count(*) AS n_rows
    FROM data_rows ANTI JOIN names USING (id_key)
    GROUP BY id_key
)
SELECT id_key AS id, 'missing' AS gap, n_sheets, n_rows,
       row_number() OVER (ORDER BY n_sheets DESC, n_rows DESC, id_key) AS priority
FROM missing
UNION ALL
SELECT id_key, 'unused', 0, 0, NULL
FROM names ANTI JOIN data_rows USING (id_key)
WHERE id_key NOT IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')
