WITH $staging
SELECT pk, sheet_id, id, bool_and(offered IS DISTINCT FROM kept) AS differs
FROM (SELECT *, [$cells] AS offered FROM staged_firsts)
JOIN (SELECT sheet_id, lower(id) AS id_key, [$cells] AS kept FROM sheet_rows)
    USING (sheet_id, id_key)
GROUP BY ALL
