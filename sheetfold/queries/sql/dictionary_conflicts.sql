SELECT id, names[1] AS kept_name, names[2:] AS dropped_names, n_entries
FROM (SELECT lower(id) AS id, list_sort(list(DISTINCT name[:255])) AS names, count(*) AS n_entries
      FROM id_dictionary
      WHERE id IS NOT NULL AND name IS NOT NULL
      GROUP BY lower(id))
WHERE len(names) > 1
