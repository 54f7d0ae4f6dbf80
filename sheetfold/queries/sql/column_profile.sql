WITH $inbox_job
SELECT sheet_id, column_no, label,
       count(row_no) - count(cell) AS n_null,
       count(number) AS n_numbers,
       count(*) FILTER (contains(cell, '-')) AS n_minus,
       count(*) FILTER (number IS NULL AND NOT contains(cell, '-')) AS n_junk,
       min(number) AS lowest, max(number) AS highest
FROM (SELECT sheet_id, unnest(range(1, 7))::INT AS column_no FROM key_counts)
LEFT JOIN labels USING (sheet_id, column_no)
LEFT JOIN data_cells USING (sheet_id, column_no)
GROUP BY ALL
