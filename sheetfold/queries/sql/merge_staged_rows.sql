WITH $staging
SELECT sheet_id, id, $cells, pk FROM (FROM sheet_rows UNION ALL BY NAME FROM staged_additions)
