SELECT sheet_id FROM inbox_files
WHERE is_file AND (ends_with(sheet_id, '.mdb') OR ends_with(sheet_id, '.accdb'))
