-- The rows that treatments.stream_repeat_linking must return.
SELECT t.row_id AS child_row_id, h.row_id AS household_row_id, t.export_id, h.root AS root_uuid,
       h.unique_code AS household_code, h.community_name AS settlement_code, t.child_idd AS child_id, t.drug_offer
FROM treatment_rows t JOIN household_rows h ON h.export_id = t.export_id AND h._uuid = t._submission__uuid
WHERE t.approved AND h.approved
