WITH RECURSIVE $inbox_job,
links AS (
    SELECT a.id_key AS id, a.name, b.id_key AS target
    FROM names a JOIN names b ON b.id_key = lower(a.name)
),
-- Walking backwards from the ids without a link never enters a ring.
finite(id, final_name, hops) AS (
    SELECT id_key, name, 0::BIGINT FROM names WHERE id_key NOT IN (SELECT id FROM links)
    UNION ALL
    SELECT links.id, final_name, hops + 1 FROM finite JOIN links ON links.target = finite.id
)
SELECT id, name, final_name, hops, hops IS NULL AS endless FROM links LEFT JOIN finite USING (id)
