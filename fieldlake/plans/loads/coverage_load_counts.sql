-- The rows that surveys.coverage_load_counts must return.
WITH judged AS (
    SELECT *, approved AND (parent_sheet IS NULL OR EXISTS (
        SELECT 1 FROM household_rows h WHERE h.export_id = k.export_id AND h._uuid = k.uuid AND h.approved
    )) AS kept
    FROM checked_keys k WHERE survey = 'coverage'
), passing AS (
    SELECT export_id FROM judged SEMI JOIN sound_exports USING (export_id) WHERE kept
    GROUP BY export_id HAVING count(DISTINCT sheet) = 4
), measures AS (
    SELECT export_id, sheet, unnest(['approved', 'loaded', if(sheet = 'households', NULL, 'matched')]) AS measure,
           '' AS header
    FROM export_sheets
    UNION SELECT export_id, sheet, 'decoded', header FROM export_headers
    WHERE sheet = 'households' AND header IN ('states', 'lgas', 'wards', 'community_name')
    UNION SELECT export_id, h.sheet, 'standardized', header
    FROM export_headers h JOIN rule_sentences r ON r.sheet = h.sheet AND @clean(sentence) = header
    WHERE check_type = 'standardization' AND h.sheet IN ('households', 'nets', 'treatments')
), outcomes AS (
    SELECT m.*, j.row_id IS NOT NULL AND CASE measure
               WHEN 'matched' THEN j.approved WHEN 'standardized' THEN kept WHEN 'loaded' THEN kept ELSE true
           END AS examined,
           CASE measure
               WHEN 'approved' THEN j.approved
               WHEN 'matched' THEN kept
               WHEN 'standardized' THEN c.cell_value IN ('0', '1', '0.0', '1.0')
               WHEN 'loaded' THEN m.export_id IN (FROM passing)
               ELSE c.cell_value IS DISTINCT FROM CASE header
                   WHEN 'states' THEN state_decoded WHEN 'lgas' THEN lga_decoded WHEN 'wards' THEN ward_decoded
                   ELSE community_decoded END
           END AS hit
    FROM measures m
    JOIN dated_exports e ON e.export_id = m.export_id AND e.survey = 'coverage'
    LEFT JOIN judged j ON j.export_id = m.export_id AND j.sheet = m.sheet
    LEFT JOIN filled_cells c ON c.sheet = j.sheet AND c.row_id = j.row_id AND c.column_name = @column(header)
    LEFT JOIN decoded_households d ON d.row_id = j.row_id AND measure = 'decoded'
    WHERE measure IS NOT NULL
)
SELECT export_id, sheet, measure, header, count(*) FILTER (examined) AS rows_in,
       count(*) FILTER (examined AND hit) AS rows_hit
FROM outcomes
GROUP BY ALL
