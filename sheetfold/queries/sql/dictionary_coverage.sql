WITH $inbox_job,
counts AS (
    SELECT sheet_id,
           (SELECT count(*) FROM data_rows d WHERE d.sheet_id = k.sheet_id) AS n_data,
           (SELECT count(*) FROM mapped m WHERE m.sheet_id = k.sheet_id) AS n_mapped,
           (SELECT count(*) FROM name_groups g WHERE g.sheet_id = k.sheet_id) AS n_groups,
           (SELECT count(DISTINCT stem) FROM name_groups g WHERE g.sheet_id = k.sheet_id) AS n_stems
    FROM key_counts k
)
SELECT sheet_id, n_mapped, n_data - n_mapped AS n_unmapped,
       n_mapped / nullif(n_data, 0) AS mapped_share, n_groups, n_stems
FROM counts
