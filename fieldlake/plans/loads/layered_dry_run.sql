-- The rows that surveys.layered_dry_run must return.
SELECT e.export_id, e.sheet, layer,
       (SELECT count(*) FROM checked_keys k
        WHERE k.export_id = e.export_id AND k.sheet = e.sheet AND (k.root_approved OR layer IN ('bronze', 'silver'))
       ) AS row_count,
       e.export_id IN (SELECT export_id FROM sound_exports) AS would_load
FROM (SELECT *, unnest(['bronze', 'silver', 'gold', 'restricted']) AS layer FROM export_sheets) e
WHERE survey <> 'coverage'
