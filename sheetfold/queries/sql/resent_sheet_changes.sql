WITH deliveries AS (
    SELECT sheet_id, 1 AS delivery, lower(id) AS id, [$cells] AS cells FROM sheet_rows
    UNION ALL
    SELECT sheet_id, delivery, lower(id), [$cells] FROM resent_rows WHERE delivery >= 2
),
contents AS (
    SELECT sheet_id, delivery, id, list_sort(list(DISTINCT cells)) AS content
    FROM deliveries
    WHERE id IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(delivery, 1, 1) OVER (PARTITION BY sheet_id ORDER BY delivery) AS previous
    FROM (SELECT DISTINCT sheet_id, delivery FROM deliveries WHERE delivery >= 2)
),
earlier AS (
    SELECT s.sheet_id, s.delivery, id, content
    FROM steps s JOIN contents c ON c.sheet_id = s.sheet_id AND c.delivery = s.previous
),
later AS (FROM contents WHERE delivery >= 2)
SELECT sheet_id, delivery, id, CASE
    WHEN earlier.content IS NULL THEN 'added'
    WHEN later.content IS NULL THEN 'removed'
    ELSE 'changed' END AS change
FROM earlier FULL JOIN later USING (sheet_id, delivery, id)
WHERE earlier.content IS DISTINCT FROM later.content
