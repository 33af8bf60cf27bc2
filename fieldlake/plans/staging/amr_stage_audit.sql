-- The rows that stage.amr_stage_audit must return.
SELECT c.row_id, c.export_id, c.child_id AS child_code, m.mother_id AS mother_code, h.unique_code AS household_code,
       h.state_name AS state, h.lga_name AS lga, h.ward_name AS ward, h.survey_cycle AS cycle,
       @flag(c.current_feeding_mode_breastfeeding, 'Yes', 'No') AS breastfeeding,
       count(*) OVER (PARTITION BY c.export_id, c.child_id) > 1 AS duplicate_code
FROM child_rows c
JOIN exports e ON e.export_id = c.export_id AND e.survey = 'amr'
LEFT JOIN mother_rows m
       ON m.export_id = c.export_id AND m._submission__uuid = c._submission__uuid AND m._index = c._parent_index
LEFT JOIN household_rows h ON h.export_id = c.export_id AND h._uuid = c._submission__uuid
