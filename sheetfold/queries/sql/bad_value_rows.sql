WITH $inbox_job,
faults AS (
    SELECT row_no, list(column_no ORDER BY column_no) AS bad_columns,
           bool_or(contains(cell, '-')) AS has_minus
    FROM bad_cells
    GROUP BY row_no
)
SELECT sheet_id, id, $spread_cells, bad_columns, has_minus FROM mapped JOIN faults USING (row_no)
