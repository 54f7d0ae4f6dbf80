WITH $default_options,
deliveries AS (
    SELECT sheet_id, 1 AS delivery, id, $cells FROM sheet_rows
    UNION ALL
    SELECT sheet_id, delivery, id, $cells FROM resent_rows WHERE delivery >= 2
),
job_rows AS (
    SELECT {'name': sheet_id, 'delivery': delivery} AS sheet_id, id, $cells
    FROM deliveries SEMI JOIN ($inbox_sheets) USING (sheet_id)
),
job_sheets AS (SELECT DISTINCT sheet_id FROM job_rows),
job_dictionary AS (FROM id_dictionary),
$job_steps
SELECT version.name AS sheet_id, version.delivery AS delivery, row_kind, id, $cells
FROM (SELECT sheet_id AS version, * EXCLUDE (sheet_id) FROM results)
QUALIFY version.delivery = max(version.delivery) OVER (PARTITION BY version.name)
