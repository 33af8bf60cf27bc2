-- The rows that changes.export_change_feed must return.
WITH firsts AS (
    SELECT export_id, root, [_uuid, _validation_status, age_hhead, water_source, phone_no] AS cells
    FROM exported_households WHERE root IS NOT NULL QUALIFY row_id = min(row_id) OVER (PARTITION BY export_id, root)
), newer AS (
    SELECT export_id, previous_export_id, root, cells FROM firsts JOIN dated_exports USING (export_id)
    WHERE export_no > 1
), older AS (
    SELECT e.export_id, e.previous_export_id, root, cells
    FROM firsts f JOIN dated_exports e ON e.previous_export_id = f.export_id
), paired AS (
    SELECT export_id, previous_export_id, root, unnest(older.cells) AS old_cell, unnest(newer.cells) AS new_cell,
           unnest(['_uuid', '_validation_status', 'age_hhead', 'water_source', 'phone_no']) AS column_name
    FROM newer JOIN older USING (export_id, previous_export_id, root)
)
SELECT export_id, root AS root_uuid, column_name, previous_export_id, 'updated' AS change_type,
       if(column_name = 'phone_no' AND old_cell IS NOT NULL, '***', old_cell) AS old_value,
       if(column_name = 'phone_no' AND new_cell IS NOT NULL, '***', new_cell) AS new_value
FROM paired WHERE old_cell IS DISTINCT FROM new_cell
UNION ALL SELECT export_id, root, '*', previous_export_id, 'inserted', NULL, NULL
          FROM newer ANTI JOIN older USING (export_id, root)
UNION ALL SELECT export_id, root, '*', previous_export_id, 'deleted', NULL, NULL
          FROM older ANTI JOIN newer USING (export_id, root)
