-- The rows that keys.quality_gate_report must return.
SELECT e.export_id, e.survey, count(*) FILTER (is_blank) AS blank_key_rows,
       count(DISTINCT (sheet, root, code)) FILTER (is_repeated) AS duplicate_keys,
       count(*) FILTER (is_repeated) AS duplicate_rows, count(*) FILTER (is_orphan) AS orphan_rows,
       blank_key_rows + duplicate_rows + orphan_rows = 0 AS passed
FROM exports e LEFT JOIN checked_keys USING (export_id)
GROUP BY e.export_id, e.survey
