-- The rows that extracts.coverage_partner_extract must return.
SELECT t.row_id AS child_row_id, h.row_id AS household_row_id, t.export_id, h.unique_code AS household_code,
       h.state_decoded AS state, h.lga_decoded AS lga, h.ward_decoded AS ward, h.community_decoded AS community,
       nullif(@strip(t.before_hyphen), '') AS child_name, @age_text(t.child_names11) AS child_age,
       t.drug_offer, t.swallow, t._index AS row_index, h._index AS row_index_main
FROM (SELECT *, string_split(child_names11, '-')[1] AS before_hyphen FROM treatment_rows) t
JOIN decoded_households h ON h.export_id = t.export_id AND h._uuid = t._submission__uuid
WHERE t.approved AND h.approved
