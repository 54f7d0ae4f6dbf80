-- The main job, given options, families, job_sheets, job_rows and job_dictionary.
slots AS (
    SELECT (row_number() OVER (ORDER BY line_no) - 1)::INT AS slot, category FROM category_lines
),
entries AS (
    SELECT if((SELECT exact_case FROM options), id, lower(id)) AS id_key, id, name
    FROM job_dictionary
    WHERE id IS NOT NULL
),
repaired AS (
    SELECT id_key, min(id) AS id, count(*) AS n_entries,
           min(if((SELECT count(*) > count(DISTINCT id_key) FROM entries),
                  name[:255], name)) AS name
    FROM entries
    GROUP BY id_key
),
names AS (SELECT id_key, coalesce(name, '') AS name FROM repaired),
suffixes AS (
    SELECT DISTINCT name, if(contains(name, '_'), string_split(name, '_')[-1], NULL) AS suffix
    FROM names
),
places AS (
    SELECT name, suffix, min(slot) AS slot,
           if(min(slot) IS NULL, name, left(name, length(name) - length(suffix) - 1)) AS stem
    FROM suffixes LEFT JOIN slots ON category = suffix
    GROUP BY name, suffix
),
all_rows AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, sheet_id, id, [$cells] AS cells,
           if((SELECT exact_case FROM options), id, lower(id)) AS id_key,
           if((SELECT exact_case FROM options),
              id IN ('Flop_hand', 'Flop_Turn_hand', 'Flop_Turn_River_hand'),
              lower(id) IN ('flop_hand', 'flop_turn_hand', 'flop_turn_river_hand')) AS is_header
    FROM job_rows
),
data_rows AS (FROM all_rows WHERE NOT is_header),
mapped AS (
    SELECT *, if((SELECT exact_case FROM options), name, lower(name)) AS name_key
    FROM data_rows JOIN names USING (id_key)
),
data_cells AS (
    SELECT *, CASE
        WHEN regexp_full_match(cell, ' *\+?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]\+?[0-9]+)? *')
             AND isfinite(try_cast(cell AS DOUBLE))
        THEN try_cast(cell AS DOUBLE) END AS number
    FROM (SELECT row_no, sheet_id, unnest(cells) AS cell, unnest(range(1, 7))::INT AS column_no
          FROM data_rows)
),
bad_cells AS (FROM data_cells WHERE cell IS NOT NULL AND number IS NULL),
headers AS (FROM all_rows WHERE is_header QUALIFY count(*) OVER (PARTITION BY sheet_id) = 1),
labels AS (
    SELECT sheet_id, column_no, label, coalesce(family, label) AS measure
    FROM (SELECT sheet_id, unnest(cells) AS label, unnest(range(1, 7))::INT AS column_no
          FROM headers)
    LEFT JOIN families ON starts_with(label, prefix)
    WHERE label IS NOT NULL
),
measures AS (
    SELECT sheet_id, measure, list(column_no ORDER BY column_no) AS source_columns,
           measure IN (SELECT family FROM families) AS is_family,
           row_number() OVER (PARTITION BY sheet_id ORDER BY min(column_no))::INT AS measure_no
    FROM labels
    GROUP BY sheet_id, measure
),
row_values AS (
    SELECT row_no, sheet_id, measure, measure_no,
           if(count(number) = count(*), sum(number), NULL) AS value
    FROM data_cells JOIN labels USING (sheet_id, column_no) JOIN measures USING (sheet_id, measure)
    GROUP BY ALL
),
mapped_values AS (FROM row_values JOIN mapped USING (row_no, sheet_id)),
name_groups AS (
    FROM (SELECT sheet_id, name_key, min(name) AS name, count(*) AS n_rows FROM mapped GROUP BY ALL)
    JOIN places USING (name)
),
means AS (
    SELECT *, if(mean < (SELECT too_large FROM options),
                 round_even(mean, 0), NULL)::BIGINT AS rounded
    FROM (SELECT sheet_id, name_key, measure, measure_no, count(value) AS n_values,
                 avg(value) AS mean, min(value) AS lowest, max(value) AS highest
          FROM mapped_values
          GROUP BY ALL)
    JOIN name_groups USING (sheet_id, name_key)
),
figures AS (
    SELECT sheet_id, stem, slot IS NOT NULL AS categorised, coalesce(slot, 0) AS slot,
           measure, measure_no,
           if((SELECT hide_after_null FROM options) AND bool_or(rounded IS NULL) OVER so_far,
              NULL, rounded) AS figure
    FROM means
    WINDOW so_far AS (PARTITION BY sheet_id, name_key ORDER BY measure_no)
),
vectors AS (
    SELECT sheet_id, stem, categorised, measure, measure_no, list(figure ORDER BY slot) AS figures
    FROM (SELECT *, unnest(range(if(categorised, (SELECT count(*) FROM slots), 1))) AS slot
          FROM (SELECT DISTINCT sheet_id, stem, categorised, measure, measure_no FROM figures))
    LEFT JOIN figures USING (sheet_id, stem, categorised, measure, measure_no, slot)
    GROUP BY ALL
),
collisions AS (
    SELECT sheet_id, stem, list(slot ORDER BY slot) FILTER (slot IS NOT NULL) AS slots,
           (sum(n_rows) FILTER (slot IS NULL))::BIGINT AS n_bare_rows,
           (sum(n_rows) FILTER (slot IS NOT NULL))::BIGINT AS n_slot_rows
    FROM name_groups
    GROUP BY sheet_id, stem
    HAVING n_bare_rows > 0 AND n_slot_rows > 0
),
key_counts AS (
    SELECT sheet_id, count(*) AS n_rows, count(id) AS n_ids, count(DISTINCT id_key) AS n_distinct,
           count(*) FILTER (is_header) AS n_headers
    FROM all_rows
    GROUP BY sheet_id
),
reasons AS (
    SELECT sheet_id, coalesce(n_rows, 0) AS n_input, CASE
        WHEN n_rows IS NULL THEN 'unreadable'
        WHEN n_ids < n_rows THEN 'null_key'
        WHEN n_distinct < n_ids THEN 'duplicate_key'
        WHEN n_headers > 1 THEN 'multiple_headers'
        WHEN sheet_id IN (SELECT sheet_id FROM bad_cells SEMI JOIN mapped USING (row_no))
            THEN 'bad_value'
        WHEN n_headers = 0 THEN 'missing_header'
        WHEN sheet_id NOT IN (SELECT sheet_id FROM measures) THEN 'empty_header'
        WHEN sheet_id IN (SELECT sheet_id FROM measures
                          WHERE NOT is_family AND len(source_columns) > 1)
            THEN 'duplicate_label'
        WHEN sheet_id IN (SELECT sheet_id FROM means WHERE mean IS NOT NULL AND rounded IS NULL)
            THEN 'overflow'
        WHEN sheet_id IN (SELECT sheet_id FROM collisions) THEN 'key_collision'
        END AS reason
    FROM job_sheets LEFT JOIN key_counts USING (sheet_id)
),
verdicts AS (SELECT *, if(reason IS NULL, 'accepted', 'rejected') AS status FROM reasons),
accepted AS (SELECT sheet_id FROM reasons WHERE reason IS NULL),
new_headers AS (
    SELECT sheet_id, id, list(measure ORDER BY measure_no) AS cells
    FROM headers JOIN measures USING (sheet_id)
    GROUP BY sheet_id, id
),
packed_rows AS (
    SELECT sheet_id, stem AS id, list(replace(cell, ',', joiner) ORDER BY measure_no) AS cells
    FROM (SELECT *, (SELECT joiner FROM options) AS joiner,
                 array_to_string([coalesce(f::VARCHAR, '') FOR f IN figures], ',') AS cell
          FROM vectors)
    GROUP BY sheet_id, stem
),
copied_rows AS (
    SELECT sheet_id, id, cells
    FROM all_rows ANTI JOIN names USING (id_key)
    WHERE NOT is_header OR (SELECT copy_old_header FROM options)
),
results AS (
    SELECT sheet_id, row_kind, id, $spread_cells
    FROM (SELECT *, 'header' AS row_kind FROM new_headers
          UNION ALL SELECT *, 'packed' FROM packed_rows
          UNION ALL SELECT *, 'copied' FROM copied_rows)
    SEMI JOIN accepted USING (sheet_id)
)
