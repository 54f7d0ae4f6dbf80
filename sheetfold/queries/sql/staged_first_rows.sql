WITH $staging
SELECT pk, sheet_id, id, $cells FROM staged_firsts
