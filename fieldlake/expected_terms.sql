-- Terms that the jobs' DuckDB statements share. Each starts at its comment and ends at an empty line.

-- expression strip: without outer white space
regexp_replace($1, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')

-- expression clean: stripped, and null if blank
nullif(nullif(nullif(@strip($1), ''), 'nan'), 'None')

-- expression cleaned_sheet: a sheet with every text column cleaned
SELECT row_id, export_id, nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_id, export_id)), ''), 'nan'), 'None')
FROM (SELECT row_id, export_id,
             regexp_replace(COLUMNS(* EXCLUDE (row_id, export_id)), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
      FROM $1)

-- expression main_sheet: a cleaned main sheet with its root and approval
SELECT *, coalesce(meta_rootuuid, 'uuid:' || _uuid) AS root,
       coalesce(_validation_status = 'validation_status_approved', false) AS approved
FROM @cleaned_sheet($1)

-- expression repeat_sheet: a cleaned repeat with its root (from the given column first) and its own approval
SELECT r.*,
       coalesce($2, (SELECT h.root FROM household_rows h
           WHERE h.export_id = r.export_id AND h._uuid = r._submission__uuid
                     ORDER BY h.row_id DESC LIMIT 1)) AS root,
       coalesce(_submission__validation_status = 'validation_status_approved', false) AS approved
FROM @cleaned_sheet($1) r

-- expression answered: a cleaned cell is a real answer
coalesce(lower($1) NOT IN ('nan', 'none', 'na'), false)

-- expression has: a cleaned cell has a choice among its words
coalesce(list_contains(regexp_split_to_array(trim(lower($1), '"'), '[\pZ\t-\r\x85]+'), $2), false)

-- expression digits: digits alone
coalesce(regexp_full_match($1, '[0-9]+'), false)

-- expression number: finite decimal text
CASE WHEN regexp_full_match($1, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST($1 AS DOUBLE)) THEN TRY_CAST($1 AS DOUBLE) END

-- expression truncated: a number cut toward zero, in an integer type
CASE WHEN regexp_full_match($1, '[+-]?[0-9]+') THEN TRY_CAST($1 AS $2) ELSE TRY_CAST(trunc(@number($1)) AS $2) END

-- expression whole: a number without a fraction, in an integer type
CASE WHEN @number($1) = trunc(@number($1)) THEN @truncated($1, $2) END

-- expression date: the real day in the first ten characters
CASE WHEN regexp_full_match(left($1, 10), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND $1 NOT LIKE '0000%'
     THEN TRY_CAST(left($1, 10) AS DATE) END

-- expression clock: the device's time, to the millisecond and without its zone
CASE WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
      AND $1 NOT LIKE '0000%'
     THEN TRY_CAST(regexp_extract($1, '^.{10}(.{9}(\.\d{1,3})?)?') AS TIMESTAMP) END

-- expression flag: a 0/1 option in words
CASE WHEN $1 IN ('1', '1.0') THEN $2 WHEN $1 IN ('0', '0.0') THEN $3 ELSE $1 END

-- expression yes_no: yes and no in title case
CASE lower($1) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE $1 END

-- expression integer_text: a number's whole part as text
coalesce(CAST(@truncated($1, BIGINT) AS VARCHAR), $1)

-- expression sentinel: integer text with 99 spelt out
CASE @integer_text($1) WHEN '99' THEN 'Don''t know' ELSE @integer_text($1) END

-- expression capitalized: first character in upper case
upper(left($1, 1)) || substr($1, 2)

-- expression wall_clock: leading date and time, with a space between
CASE WHEN regexp_matches($1, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d') THEN left($1, 10) || ' ' || substr($1, 12, 8)
    ELSE $1 END

-- expression time_of_day: a real time with its zone's hours
CASE WHEN regexp_full_match($1, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
     THEN left($1, 8) || regexp_extract(replace($1, 'Z', '+00'), '[+-]\d\d') ELSE $1 END

-- expression band: the hundred that the last three digits close
CASE WHEN regexp_matches($1, '[1-9]\d\d$')
     THEN printf('%03d - %s', TRY_CAST(right($1, 3) AS INTEGER) - 99, right($1, 3)) ELSE $1 END

-- expression recoded: a cell under the recode of the map row m
CASE m.recode
    WHEN 'integer_text' THEN @integer_text($1)
    WHEN 'sentinel_label' THEN @sentinel($1)
    WHEN 'flag_to_yes_no' THEN @flag($1, 'Yes', 'No')
    WHEN 'yes_no_case' THEN @yes_no($1)
    WHEN 'capitalize_first' THEN @capitalized($1)
    WHEN 'underscores_to_spaces' THEN replace($1, '_', ' ')
    WHEN 'date_text' THEN CAST(@date($1) AS VARCHAR)
    WHEN 'wall_clock_text' THEN @wall_clock($1)
    WHEN 'time_of_day_text' THEN @time_of_day($1)
    WHEN 'range_label' THEN @band($1)
    WHEN 'labels' THEN list_concat([entry.label FOR entry IN m.code_labels IF entry.code = lower($1)],
                                   [entry.label FOR entry IN m.code_labels IF entry.code = $1], [$1])[1]
    ELSE $1 END

-- expression age_text: the first digits after the first hyphen
nullif(regexp_extract($1, '(?s)-.*?([0-9]+)', 1), '')

-- expression column: a header's column name
regexp_replace(lower($1), '[^0-9a-z_]', '_', 'g')

-- table dated_exports: exports with their age rank and their neighbours in the round
SELECT * REPLACE (@clean(default_state) AS default_state, @clean(default_cycle) AS default_cycle),
       row_number() OVER (ORDER BY exported_at, export_id) AS export_age,
       row_number() OVER in_round AS export_no,
       lag(export_id) OVER in_round AS previous_export_id,
       lead(exported_at) OVER in_round AS next_exported_at,
       lead(export_id) OVER in_round IS NULL AS is_latest
FROM exports
WINDOW in_round AS (PARTITION BY round_name ORDER BY exported_at, export_id)

-- table export_sheets: the sheets that each export's survey has
SELECT e.*, unnest(CASE survey
    WHEN 'amr' THEN ['households', 'mothers', 'children']
    WHEN 'mortality' THEN ['households', 'mothers', 'pregnancies']
    WHEN 'coverage' THEN ['households', 'rosters', 'nets', 'treatments']
    WHEN 'pharmacy' THEN ['pharmacies'] END) AS sheet
FROM dated_exports e

-- table export_headers: the non-null headers of each export's first entry for a sheet
SELECT * FROM (
    SELECT export_id, entry.sheet AS sheet, unnest(entry.headers) AS header
    FROM (SELECT export_id, entry
        FROM (SELECT export_id, unnest(sheets) AS entry, generate_subscripts(sheets, 1) AS place FROM exports)
          QUALIFY place = min(place) OVER (PARTITION BY export_id, entry.sheet)))
WHERE header IS NOT NULL

-- table household_rows: all households
@main_sheet(households)

-- table shop_rows: all drug shops
@main_sheet(pharmacies)

-- table mother_rows: all mothers
@repeat_sheet(mothers, _submission_meta_rootuuid)

-- table child_rows: all children
@repeat_sheet(children, _submission_meta_rootuuid)

-- table pregnancy_rows: all pregnancies, with the code of the mother they are nested under
SELECT *, coalesce(structural_code, motherid) AS repaired_code
FROM (SELECT p.*, (SELECT m.mother_id FROM mother_rows m
                   WHERE m.export_id = p.export_id AND m._index = p._parent_index AND m.mother_id IS NOT NULL
                   ORDER BY m.row_id DESC LIMIT 1) AS structural_code
      FROM @repeat_sheet(pregnancies, _submission_meta_rootuuid) p)

-- table roster_rows: all roster entries
@repeat_sheet(rosters, NULL)

-- table net_rows: all nets
@repeat_sheet(nets, NULL)

-- table treatment_rows: all treatments
@repeat_sheet(treatments, NULL)

-- table all_keys: the key and parent key of every row of every sheet
SELECT 'households' AS sheet, row_id, export_id, root, '' AS code, NULL AS parent_sheet, NULL AS parent_code,
       approved, _uuid AS uuid, _index AS place, meta_rootuuid AS own_root, _validation_status AS status
FROM household_rows
UNION ALL SELECT 'pharmacies', row_id, export_id, root, '', NULL, NULL,
       approved, _uuid, _index, meta_rootuuid, _validation_status FROM shop_rows
UNION ALL SELECT 'mothers', row_id, export_id, root, mother_id, 'households', '',
       approved, _submission__uuid, _parent_index, _submission_meta_rootuuid, NULL FROM mother_rows
UNION ALL SELECT 'children', row_id, export_id, root, child_id, 'mothers', motherid,
       approved, _submission__uuid, _parent_index, _submission_meta_rootuuid, NULL FROM child_rows
UNION ALL SELECT 'pregnancies', row_id, export_id, root, preg_id, 'mothers', repaired_code,
       approved, _submission__uuid, _parent_index, _submission_meta_rootuuid, NULL FROM pregnancy_rows
UNION ALL SELECT 'rosters', row_id, export_id, root, child_id, 'households', '',
       approved, _submission__uuid, _parent_index, NULL, NULL FROM roster_rows
UNION ALL SELECT 'nets', row_id, export_id, root, net_id, 'households', '',
       approved, _submission__uuid, _parent_index, NULL, NULL FROM net_rows
UNION ALL SELECT 'treatments', row_id, export_id, root, child_idd, 'households', '',
       approved, _submission__uuid, _parent_index, NULL, NULL FROM treatment_rows

-- table approved_roots: the roots of approved households
SELECT DISTINCT export_id, root FROM household_rows WHERE approved AND root IS NOT NULL

-- table checked_keys: the rows of known exports, each with what is wrong with its key
SELECT k.*, e.survey, e.round_name, e.export_age,
       k.root IS NULL OR k.code IS NULL AS is_blank,
       NOT is_blank AND count(*) OVER (PARTITION BY k.export_id, k.sheet, k.root, k.code) > 1 AS is_repeated,
       k.parent_sheet IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM all_keys p
           WHERE p.export_id = k.export_id AND p.sheet = k.parent_sheet AND p.root = k.root AND p.code = k.parent_code
       ) AS is_orphan,
       EXISTS (
           SELECT 1 FROM all_keys m
           WHERE m.export_id = k.export_id AND m.root = k.root
             AND m.sheet = if(e.survey = 'pharmacy', 'pharmacies', 'households')
             AND (m.approved OR (m.status IS NULL AND e.survey = 'pharmacy' AND e.blank_is_approved))
       ) AS root_approved
FROM all_keys k JOIN export_sheets e USING (export_id, sheet)

-- table sound_exports: exports without a fault in any key
SELECT * FROM dated_exports
WHERE export_id NOT IN (SELECT export_id FROM checked_keys WHERE is_blank OR is_repeated OR is_orphan)

-- table exported_households: households with their export's columns
SELECT * EXCLUDE (sheets, sheet) FROM household_rows JOIN export_sheets USING (export_id) WHERE sheet = 'households'

-- table code_lines: the cleaned code lists
SELECT line_id, round_name, @clean(state_code) AS state_code, @clean(state_label) AS state_label,
       @clean(lga_code) AS lga_code, @clean(lga_label) AS lga_label,
       @clean(ward_code) AS ward_code, @clean(ward_label) AS ward_label,
       @clean(settlement_code) AS settlement_code, @clean(settlement_label) AS settlement_label,
       @clean(sample_count) AS sample_count
FROM locations

-- expression listed_label: as a list of one, the label of the round's last line with the cell of row h as its code
SELECT [l.$2_label] FROM code_lines l WHERE l.round_name = h.round_name AND l.$2_code = h.$1
ORDER BY l.line_id DESC LIMIT 1

-- table decoded_households: coverage households with their place labels
SELECT h.*,
       CASE WHEN @digits(h.states) THEN coalesce(
           (SELECT arg_max(l.state_label, l.line_id) FROM code_lines l
               WHERE l.round_name = h.round_name AND l.state_code = h.states),
           (SELECT arg_max(l.state_label, l.line_id) FROM code_lines l
            WHERE l.round_name = h.round_name AND @digits(l.lga_code) AND left(l.lga_code, -2) = h.states),
           h.states)
       ELSE coalesce(
           (SELECT arg_min(l.state_label, l.line_id) FROM code_lines l
               WHERE l.round_name = h.round_name AND l.state_code = h.states),
           h.states) END AS state_decoded,
       coalesce(@listed_label(lgas, lga), [h.lgas])[1] AS lga_decoded,
       coalesce(@listed_label(wards, ward), [h.wards])[1] AS ward_decoded,
       coalesce(@listed_label(community_name, settlement), [h.community_name])[1] AS community_decoded
FROM exported_households h WHERE survey = 'coverage'

-- table decoded_shops: shops of pharmacy exports with their district's label
SELECT h.*, coalesce(@listed_label(lgas, lga), [h.lgas])[1] AS lga_decoded
FROM (SELECT * EXCLUDE (sheets) FROM shop_rows JOIN dated_exports USING (export_id) WHERE survey = 'pharmacy') h

-- table export_prefixes: the cycle prefix of each export's first household code
SELECT export_id, upper(nullif(regexp_extract(arg_min(unique_code, row_id), '^[A-Za-z]+[0-9]*'), '')) AS prefix
FROM household_rows GROUP BY export_id

-- table placed_households: mortality households with their place from whichever question holds it
SELECT *, @capitalized(typed_lga) AS lga_placed
FROM (SELECT *, coalesce(states, default_state) AS state_placed, coalesce(lgas, lga_confirm, lgas_k) AS typed_lga,
             replace(coalesce(ward, wards, ward_confirm), '_', ' ') AS ward_placed,
             replace(coalesce(community_confirm, community_name, check_hh), '_', ' ') AS community_placed
      FROM exported_households WHERE survey = 'mortality')

-- table clocked_households: households of latest exports with their clocks and duration
SELECT *, CASE WHEN end_local > start_local THEN epoch_ms(end_local) - epoch_ms(start_local) END AS duration_ms
FROM (SELECT *, @clock(starttime) AS start_local, @clock(endtime) AS end_local FROM exported_households WHERE is_latest)

-- table raw_cells: every text cell of every sheet, nulls included
SELECT 'households' AS sheet, * FROM @long_form(households)
UNION ALL SELECT 'mothers', * FROM @long_form(mothers)
UNION ALL SELECT 'children', * FROM @long_form(children)
UNION ALL SELECT 'pregnancies', * FROM @long_form(pregnancies)
UNION ALL SELECT 'rosters', * FROM @long_form(rosters)
UNION ALL SELECT 'nets', * FROM @long_form(nets)
UNION ALL SELECT 'treatments', * FROM @long_form(treatments)
UNION ALL SELECT 'pharmacies', * FROM @long_form(pharmacies)

-- expression long_form: one row per text cell of a sheet
FROM $1 UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, export_id))))

-- table filled_cells: every cleaned cell that is not blank
SELECT * FROM (SELECT * REPLACE (@clean(cell_value) AS cell_value) FROM raw_cells) WHERE cell_value IS NOT NULL

-- table maps_in_force: the map rows that feed a column
SELECT *, lower(@strip(map_action)) AS action, @column(source_header) AS column_name
FROM field_maps
WHERE action IN ('keep', 'review') AND source_header <> '' AND db_name <> ''
  AND NOT regexp_matches(coalesce(recode, ''), '^(derived|coalesce)')

-- table first_arrivals: the rows whose concatenated id no older export of their survey has on the same sheet
SELECT *, concat(uuid, '_', place) AS concatenated_id FROM checked_keys
QUALIFY export_age = min(export_age) OVER (PARTITION BY survey, sheet, concatenated_id)

-- table asked_columns: the household columns that each export's form has
SELECT DISTINCT export_id, @column(header) AS column_name FROM export_headers WHERE sheet = 'households'

-- table loaded_keys: the rows of sound amr, mortality and pharmacy exports, and whether they are fit for gold
SELECT k.*, m.approved OR (m.status IS NULL AND e.blank_is_approved) AS is_gold
FROM checked_keys k
JOIN sound_exports e USING (export_id)
JOIN checked_keys m ON m.export_id = k.export_id AND m.root = k.root AND m.parent_sheet IS NULL
WHERE k.survey <> 'coverage'

-- table gold_keys: of those, the row that each gold key ends with
SELECT * FROM loaded_keys WHERE is_gold
QUALIFY export_age = max(export_age) OVER (PARTITION BY survey, sheet, root, code)

-- table followed_maps: the map row that each published name follows in each export
SELECT export_id, m.*
FROM export_headers h JOIN exports e USING (export_id)
JOIN maps_in_force m ON m.survey = e.survey AND m.sheet = h.sheet AND m.source_header = h.header
QUALIFY row_number() OVER (PARTITION BY export_id, m.sheet, db_name ORDER BY map_id DESC) = 1
