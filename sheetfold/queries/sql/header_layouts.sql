WITH $inbox_job,
counted AS (
    SELECT lower(n.id) AS header_id, n.cells, count(*) AS n_sheets,
           count(DISTINCT h.cells) AS n_source_layouts, sum(n_ids - n_headers)::BIGINT AS n_rows
    FROM new_headers n JOIN headers h USING (sheet_id) JOIN key_counts USING (sheet_id)
    GROUP BY ALL
)
SELECT header_id, $spread_cells, n_sheets, n_source_layouts, n_rows FROM counted
