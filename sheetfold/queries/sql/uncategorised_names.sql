WITH $inbox_job
SELECT name, if(suffix IS NULL, 'no_suffix', 'unknown_suffix') AS warning, suffix,
       count(*) AS n_sheets, sum(n_rows)::BIGINT AS n_rows
FROM name_groups
WHERE slot IS NULL
GROUP BY ALL
