-- The rows that links.propagate_root_ids must return.
SELECT sheet, row_id, export_id, root AS root_uuid,
       CASE WHEN own_root IS NOT NULL THEN 'own' WHEN root IS NULL THEN 'none'
            WHEN parent_sheet IS NULL THEN 'derived' ELSE 'household' END AS root_source
FROM all_keys
