WITH $inbox_job,
new_slots AS (
    SELECT category, row_number() OVER (ORDER BY category) - 1 AS slot
    FROM (SELECT category FROM slots WHERE category <> '' UNION VALUES ('misc'), ('tbd'))
),
named AS (
    SELECT sheet_id, measure_no, figure,
           if(categorised OR (SELECT count(*) FROM slots) = 1, stem || '_' || category, stem) AS name
    FROM figures JOIN slots USING (slot) SEMI JOIN accepted USING (sheet_id)
    WHERE figure IS NOT NULL
),
moved AS (
    SELECT sheet_id, measure_no, figure, slot IS NOT NULL AS categorised, coalesce(slot, 0) AS slot,
           if(category IS NULL, name, left(name, length(name) - length(category) - 1)) AS stem
    FROM named LEFT JOIN new_slots ON contains(name, '_') AND category = string_split(name, '_')[-1]
),
new_cells AS (
    SELECT sheet_id, stem, measure_no,
           string_agg(coalesce(figure::VARCHAR, ''), '_' ORDER BY slot) AS cell
    FROM (SELECT *, unnest(range(if(categorised, (SELECT count(*) FROM new_slots), 1))) AS slot
          FROM (SELECT DISTINCT sheet_id, stem, categorised FROM moved) JOIN measures USING (sheet_id))
    LEFT JOIN moved USING (sheet_id, stem, categorised, measure_no, slot)
    GROUP BY ALL
),
new_rows AS (
    SELECT sheet_id, stem, list(cell ORDER BY measure_no) AS cells FROM new_cells GROUP BY ALL
)
FROM (FROM results WHERE row_kind <> 'packed'
      UNION ALL SELECT sheet_id, 'packed', stem, $spread_cells FROM new_rows)
WHERE sheet_id NOT IN (
    SELECT sheet_id FROM moved GROUP BY sheet_id, stem HAVING count(DISTINCT categorised) > 1
)
