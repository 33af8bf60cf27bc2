-- The rows that stage.mortality_stage_audit must return.
WITH homes AS (
    SELECT * FROM placed_households QUALIFY row_id = min(row_id) OVER (PARTITION BY export_id, unique_code)
)
SELECT m.row_id, m.export_id, m.household_id AS household_code, m.mother_id AS mother_code,
       h.row_id IS NULL AS is_orphan,
       h.state_placed AS state, h.lga_placed AS lga, h.community_placed AS community,
       CASE WHEN regexp_full_match(m.birth_month, '([1-9]|1[0-2])(\.0)?')
            THEN monthname(make_date(2000, @whole(m.birth_month, INTEGER), 1)) ELSE m.birth_month END AS birth_month,
       @integer_text(m.c_alive) AS children_alive, concat(m._submission__uuid, '_', m._parent_index) AS concatenated_id
FROM mother_rows m
JOIN exports e ON e.export_id = m.export_id AND e.survey = 'mortality'
LEFT JOIN homes h ON h.export_id = m.export_id AND h.unique_code = m.household_id
