WITH $inbox_job
SELECT name_key AS name, count(*) AS est_rows
FROM mapped
GROUP BY name_key
HAVING count(*) >= 0.0015 * (SELECT count(*) FROM mapped)
