WITH $inbox_job,
pool AS (
    SELECT sheet_id, measure, value, min(name) OVER (PARTITION BY name_key) AS name
    FROM mapped_values SEMI JOIN accepted USING (sheet_id)
),
placed AS (
    SELECT sheet_id, measure, value, stem,
           slot IS NOT NULL AS categorised, coalesce(slot, 0) AS slot
    FROM pool JOIN places USING (name)
    WHERE value IS NOT NULL
),
pooled_figures AS (
    SELECT stem, categorised, measure, slot, round_even(avg(value), 0)::BIGINT AS figure
    FROM placed
    GROUP BY ALL
),
pooled_rows AS (
    SELECT stem, categorised, measure, count(*) AS n_values, count(DISTINCT sheet_id) AS n_sheets
    FROM placed
    GROUP BY ALL
)
SELECT stem, categorised, measure,
       string_agg(coalesce(figure::VARCHAR, ''), '_' ORDER BY slot) AS packed, n_values, n_sheets
FROM (SELECT *, unnest(range(if(categorised, (SELECT count(*) FROM slots), 1))) AS slot
      FROM pooled_rows)
LEFT JOIN pooled_figures USING (stem, categorised, measure, slot)
GROUP BY ALL
