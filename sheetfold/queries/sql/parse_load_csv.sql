WITH $loading
SELECT line_id, sheet_id, malformed, n_fields, id, $cells FROM records
