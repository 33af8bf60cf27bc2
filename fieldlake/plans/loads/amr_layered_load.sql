-- The rows that surveys.amr_layered_load must return.
SELECT c.root AS root_uuid, c.child_id AS child_code, c.export_id, c.motherid AS mother_code,
       h.state_name AS state, h.lga_name AS lga, h.ward_name AS ward, h.community_label AS community,
       h.survey_cycle AS cycle, @date(c.child_dob) AS child_dob, @whole(c.ari_count, INTEGER) AS no_ari,
       @whole(c._submission__id, BIGINT) AS submission_id,
       @flag(c.current_feeding_mode_breastfeeding, 'Yes', 'No') AS breastfeeding,
       c._submission__uuid || '_' || c._parent_index AS concatenated_id, NULL::VARCHAR AS child_weight
FROM child_rows c
JOIN sound_exports e USING (export_id)
JOIN household_rows h USING (export_id, root)
WHERE e.survey = 'amr' AND h.approved
QUALIFY e.export_age = max(e.export_age) OVER (PARTITION BY c.root, c.child_id)
