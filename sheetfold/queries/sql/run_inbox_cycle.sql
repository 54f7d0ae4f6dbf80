WITH $inbox_job
SELECT sheet_id, store, detail, id, $cells
FROM (
    SELECT sheet_id, 'verdict' AS store, coalesce(reason, status) AS detail FROM verdicts
    UNION ALL BY NAME
    SELECT *, 'result' AS store, row_kind AS detail FROM results
    UNION ALL BY NAME
    SELECT *, if(reason IS NULL, 'processed', 'quarantine') AS store, reason AS detail
    FROM sheet_rows JOIN verdicts USING (sheet_id)
    UNION ALL BY NAME
    SELECT sheet_id, 'offending' AS store, id, $spread_cells
    FROM mapped JOIN verdicts USING (sheet_id) SEMI JOIN bad_cells USING (row_no)
    WHERE reason = 'bad_value'
    UNION ALL BY NAME
    SELECT sheet_id, 'name_warning' AS store, name AS id,
           if(suffix IS NULL, 'no_suffix', 'unknown_suffix') AS detail
    FROM name_groups SEMI JOIN accepted USING (sheet_id)
    WHERE slot IS NULL
    UNION ALL BY NAME
    SELECT sheet_id, 'key_warning' AS store
    FROM results
    GROUP BY sheet_id
    HAVING count(DISTINCT lower(id)) < count(*)
)
