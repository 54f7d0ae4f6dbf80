WITH RECURSIVE entries AS (SELECT DISTINCT lower(id) AS id, lower(name) AS name FROM id_dictionary),
links AS (
    SELECT DISTINCT a.name, b.name AS other
    FROM entries a JOIN entries b ON a.id = b.id AND a.name <> b.name
),
reach(name, origin) AS (
    SELECT name, name FROM links GROUP BY name HAVING name < min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (name)
)
SELECT name, min(origin) AS cluster_name, count(*) OVER (PARTITION BY min(origin)) AS n_names
FROM reach
GROUP BY name
