WITH $inbox_job,
marked AS (SELECT *, slot > min(slot) OVER (PARTITION BY category) AS shadowed FROM slots)
SELECT slot, category, shadowed, count(id_key) AS n_ids, count(DISTINCT stem) AS n_stems
FROM marked LEFT JOIN (FROM names JOIN places USING (name)) USING (slot)
GROUP BY ALL
