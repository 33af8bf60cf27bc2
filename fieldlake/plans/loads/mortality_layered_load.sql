-- The rows that surveys.mortality_layered_load must return.
SELECT p.root AS root_uuid, p.preg_id AS pregnancy_code, p.export_id, p.repaired_code AS mother_code,
       h.state_placed AS state, h.lga_placed AS lga, h.ward_placed AS ward,
       CASE lower(p.q114_pregnancy_outcome) WHEN 'alive' THEN 'Born Alive' WHEN 'dead' THEN 'Born dead'
            WHEN 'miscarriage' THEN 'Miscarriage and Abortion' ELSE p.q114_pregnancy_outcome END AS birth_form,
       @truncated(p.q120i_pregnancy_end_year, INTEGER) AS year_ended,
       @sentinel(p.q120iii_pregnancy_end_day) AS day_ended, @yes_no(p.q124_child_alive) AS child_still_alive
FROM pregnancy_rows p
SEMI JOIN sound_exports USING (export_id)
JOIN placed_households h USING (export_id, root)
WHERE h.approved
QUALIFY h.export_age = max(h.export_age) OVER (PARTITION BY p.root, p.preg_id)
