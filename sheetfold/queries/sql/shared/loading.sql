$held_ids,
split_lines AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){1,7}')
        THEN [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
              FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
        END AS fields
    FROM load_lines
    WHERE line_no > 1
),
records AS (
    SELECT line_id, load_file, line_no, sheet_id, fields IS NULL AS malformed,
           len(fields)::INT AS n_fields, fields[1] AS id, $spread_cells
    FROM (SELECT *, fields[2:] AS cells FROM split_lines)
),
fates AS (
    SELECT *, CASE
        WHEN malformed THEN 'malformed'
        WHEN id IS NULL THEN 'null_id'
        WHEN held THEN 'in_target'
        WHEN first_line_id < line_id THEN 'earlier_in_load'
        END AS reason
    FROM (SELECT *, lower(id) AS id_key,
                 min(line_id) OVER (PARTITION BY sheet_id, lower(id)) AS first_line_id
          FROM records)
    LEFT JOIN held_ids USING (sheet_id, id_key)
),
loaded AS (SELECT line_id, sheet_id, id, $cells FROM fates WHERE reason IS NULL)
