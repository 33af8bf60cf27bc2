-- The rows that links.coverage_repeat_keys must return.
WITH homes AS (SELECT * FROM household_rows QUALIFY row_id = min(row_id) OVER (PARTITION BY export_id, _uuid))
SELECT k.sheet, k.row_id, k.export_id, k.code || k.uuid AS row_key, k.place || k.uuid AS raw_parent_key,
       k.uuid || '_' || coalesce(h._index, '') AS concatenated_id,
       h.unique_code AS household_code, h.household_no, h.wards AS ward_code
FROM all_keys k LEFT JOIN homes h ON h.export_id = k.export_id AND h._uuid = k.uuid
WHERE k.sheet IN ('rosters', 'nets', 'treatments')
