-- The rows that keys.missing_parent_keys must return.
SELECT export_id, sheet, count(DISTINCT uuid) AS missing_keys, count(uuid) AS missing_rows,
       count(*) FILTER (uuid IS NULL) AS blank_rows,
       array_to_string(list_sort(list(DISTINCT uuid) FILTER (uuid IS NOT NULL))[:10], ',') AS examples
FROM all_keys k
WHERE parent_sheet IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM household_rows h WHERE h.export_id = k.export_id AND h._uuid = k.uuid)
GROUP BY export_id, sheet
