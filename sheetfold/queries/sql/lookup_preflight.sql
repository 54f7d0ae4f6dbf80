WITH repeated AS (
    SELECT lower(id) FROM id_dictionary WHERE id IS NOT NULL GROUP BY lower(id) HAVING count(*) > 1
)
SELECT count(*) AS n_entries,
       count(*) - count(id) AS n_null_ids,
       count(DISTINCT lower(id)) AS n_ids,
       (SELECT count(*) FROM repeated) AS n_repeated_ids,
       EXISTS (FROM repeated) AS needs_repair,
       count(*) FILTER (length(name) > 255) AS n_long_names,
       (SELECT count(*) FROM category_lines) AS n_slots,
       (SELECT count(DISTINCT category) FROM category_lines) AS n_categories,
       EXISTS (FROM category_lines) AS can_run
FROM id_dictionary
