-- The rows that links.approval_policy_counts must return.
SELECT export_id, sheet, count(*) AS row_count, count(*) FILTER (approved) AS own_approved,
       count(*) FILTER (by_root) AS root_approved, count(*) FILTER (leniently) AS root_lenient,
       count(*) FILTER (approved AND by_uuid) AS cascade_approved
FROM (SELECT *,
             EXISTS (FROM household_rows h WHERE h.export_id = k.export_id AND h.root = k.root AND h.approved)
                 AS by_root,
             EXISTS (FROM household_rows h WHERE h.export_id = k.export_id AND h.root = k.root
                     AND (h.approved OR h._validation_status IS NULL)) AS leniently,
             EXISTS (FROM household_rows h WHERE h.export_id = k.export_id AND h._uuid = k.uuid AND h.approved)
                 AS by_uuid
      FROM all_keys k WHERE parent_sheet IS NOT NULL)
GROUP BY export_id, sheet
