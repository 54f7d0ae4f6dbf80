held_ids AS (SELECT DISTINCT sheet_id, lower(id) AS id_key, true AS held FROM sheet_rows)
