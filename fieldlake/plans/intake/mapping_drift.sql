-- The rows that headers.mapping_drift must return.
WITH fed AS (
    SELECT e.export_id, m.*, EXISTS (
        SELECT 1 FROM export_headers h
        WHERE h.export_id = e.export_id AND h.sheet = m.sheet AND h.header = m.source_header
    ) AS present
    FROM exports e JOIN maps_in_force m USING (survey)
), entries(export_id, sheet, check_type, entry) AS (
    SELECT export_id, sheet, 'mapped_column_missing', db_name FROM fed
    GROUP BY export_id, sheet, db_name HAVING NOT bool_or(present)
    UNION SELECT export_id, sheet, 'unverified_mapping', db_name FROM fed WHERE present AND action = 'review'
    UNION SELECT export_id, sheet, 'unmapped_header', header
          FROM export_headers h JOIN exports e USING (export_id) SEMI JOIN field_maps USING (survey, sheet)
          WHERE NOT starts_with(header, 'Unnamed:') AND NOT EXISTS (
              SELECT 1 FROM field_maps m WHERE m.survey = e.survey AND m.sheet = h.sheet AND m.source_header = h.header)
)
SELECT export_id, sheet, check_type, count(*)::INTEGER AS name_count,
       string_agg(entry, ', ' ORDER BY entry) AS name_list
FROM entries GROUP BY ALL
