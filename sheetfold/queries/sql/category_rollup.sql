WITH $inbox_job,
facts AS (
    SELECT sheet_id, measure, value, headers.id_key AS header_id, coalesce(slot, -1) AS slot
    FROM mapped_values JOIN places USING (name) JOIN headers USING (sheet_id)
    WHERE value < 32767.5
)
SELECT measure, ['detail', 'header', 'slot', 'total'][grouping(header_id, slot) + 1] AS level,
       header_id, slot, count(*) AS n_values, count(DISTINCT sheet_id) AS n_sheets,
       avg(value) AS mean
FROM facts
GROUP BY measure, CUBE (header_id, slot)
