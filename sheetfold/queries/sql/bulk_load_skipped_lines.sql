WITH $loading
SELECT line_id, load_file, line_no, sheet_id, id, reason,
       if(reason = 'earlier_in_load', first_line_id, NULL) AS kept_line_id
FROM fates
WHERE reason IS NOT NULL
