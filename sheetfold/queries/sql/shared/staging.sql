$held_ids,
staged_firsts AS (
    SELECT pk, sheet_id, id, $cells, lower(id) AS id_key
    FROM staged_rows
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, lower(id) ORDER BY pk) = 1
),
staged_additions AS (
    SELECT pk, sheet_id, id, $cells FROM staged_firsts ANTI JOIN held_ids USING (sheet_id, id_key)
)
