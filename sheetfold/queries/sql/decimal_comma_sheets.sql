WITH marked AS (
    SELECT sheet_id, id, [$cells] AS texts,
           lower(id) IN (SELECT lower(id) FROM id_dictionary)
           AND lower(id) NOT IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand') AS is_mapped,
           [(regexp_full_match(cell, ' *\+?([0-9]+,[0-9]*|,[0-9]+)([eE]\+?[0-9]+)? *')
             AND isfinite(try_cast(replace(cell, ',', '.') AS DOUBLE))) IS TRUE
            FOR cell IN [$cells]] AS has_comma
    FROM sheet_rows
),
counts AS (
    SELECT sheet_id, count(*) AS n_rows, sum(list_sum(has_comma::INT[]))::BIGINT AS n_cells
    FROM marked
    WHERE is_mapped AND list_bool_or(has_comma)
    GROUP BY sheet_id
),
converted AS (
    SELECT sheet_id, id, [
        if(is_mapped AND has_comma[i], replace(texts[i], ',', '.'), texts[i]) FOR i IN range(1, 7)
    ] AS cells
    FROM marked
),
with_commas AS (WITH $inbox_job SELECT sheet_id, reason AS reason_before FROM verdicts),
with_points AS (
    WITH $default_options,
    job_sheets AS ($inbox_sheets),
    job_rows AS (SELECT sheet_id, id, $spread_cells FROM converted),
    job_dictionary AS (FROM id_dictionary),
    $job_steps
    SELECT sheet_id, reason AS reason_after FROM verdicts
)
SELECT *, reason_after IS NULL AS convertible
FROM counts JOIN with_commas USING (sheet_id) JOIN with_points USING (sheet_id)
