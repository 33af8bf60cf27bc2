-- The rows that surveys.layered_issue_log must return.
WITH layered AS (
    SELECT *, unnest(if(root_approved, ['silver', 'gold'], ['silver'])) AS layer,
           coalesce(root, 'None') || if(sheet = 'households', '', ' | ' || coalesce(code, 'None')) AS own_key,
           coalesce(root, 'None') || if(sheet = 'mothers', '', ' | ' || coalesce(parent_code, 'None')) AS parent_key
    FROM checked_keys WHERE survey IN ('amr', 'mortality')
), orphans AS (
    SELECT * FROM layered k
    WHERE parent_sheet IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM layered p
        WHERE p.export_id = k.export_id AND p.layer = k.layer AND p.sheet = k.parent_sheet
          AND p.root IS NOT DISTINCT FROM k.root AND p.code IS NOT DISTINCT FROM k.parent_code)
)
SELECT export_id, layer, sheet, 'blank_key' AS check_type, own_key AS row_key, 1::BIGINT AS row_count
FROM layered WHERE is_blank
UNION ALL SELECT export_id, layer, sheet, 'duplicate_key', own_key, count(*) FROM layered WHERE NOT is_blank
          GROUP BY export_id, layer, sheet, root, code, own_key HAVING count(*) > 1
UNION ALL SELECT export_id, layer, sheet, 'no_parent', parent_key, 1 FROM orphans WHERE survey = 'amr'
UNION ALL SELECT export_id, layer, sheet, 'no_parent', parent_key, count(*) FROM orphans WHERE survey = 'mortality'
          GROUP BY export_id, layer, sheet, root, parent_code, parent_key
