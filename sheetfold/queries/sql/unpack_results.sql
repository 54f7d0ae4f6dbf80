WITH $inbox_job,
shown AS (
    SELECT sheet_id, stem, measure, figure::INT AS average,
           if(categorised OR (SELECT count(*) FROM slots) = 1, slot, -1)::INT AS slot
    FROM figures SEMI JOIN accepted USING (sheet_id)
    WHERE figure IS NOT NULL
)
SELECT sheet_id, stem, measure, slot, category, average FROM shown LEFT JOIN slots USING (slot)
