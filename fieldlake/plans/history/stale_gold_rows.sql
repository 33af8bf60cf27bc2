-- The rows that reconcile.stale_gold_rows must return.
WITH loaded AS (
    SELECT * FROM checked_keys SEMI JOIN sound_exports USING (export_id)
    WHERE survey = 'amr' AND root_approved
    QUALIFY export_age = max(export_age) OVER (PARTITION BY sheet, root, code)
), newest AS (
    SELECT round_name, arg_max(export_id, export_age) AS checked_export_id FROM sound_exports WHERE survey = 'amr'
    GROUP BY ALL
)
SELECT l.sheet, l.root AS root_uuid, l.code AS row_code, l.export_id AS loaded_export_id, checked_export_id,
       CASE WHEN h.row_id IS NULL THEN 'deleted' WHEN NOT h.approved THEN 'withdrawn' ELSE 'entry_removed' END AS reason
FROM loaded l JOIN newest USING (round_name)
LEFT JOIN household_rows h ON h.export_id = checked_export_id AND h.root = l.root
WHERE l.export_id <> checked_export_id
