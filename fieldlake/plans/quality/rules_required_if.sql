-- The rows that skip_logic.rules_required_if must return.
WITH due(row_id, export_id, rule_id, column_name, cell) AS (
    SELECT row_id, export_id, 'c1', 'witness_name', witness_name FROM exported_households WHERE @has(witness, 'yes')
    UNION ALL SELECT row_id, export_id, 'c2', 'other_water_source', other_water_source FROM exported_households
              WHERE @has(water_source, 'others')
    UNION ALL SELECT row_id, export_id, 'c3', 'hh_education_level', hh_education_level FROM exported_households
              WHERE @has(q_western, 'western')
    UNION ALL SELECT row_id, export_id, 'c4', 'shared_toilet', shared_toilet FROM exported_households
              WHERE @has(toilet_facility, 'open_pit') OR @has(toilet_facility, 'slab_pit')
                 OR @has(toilet_facility, 'vented_pit') OR @has(toilet_facility, 'flush')
    UNION ALL SELECT row_id, export_id, 'c5', 'willingness', willingness FROM exported_households
              WHERE @number(no_eligible_children) > 0
    UNION ALL SELECT row_id, export_id, 'c6', 'no_eligible', no_eligible FROM exported_households
              WHERE @number(no_eligible_children) = 0
    UNION ALL SELECT row_id, export_id, 'c7', 'hh_education_level', hh_education_level FROM exported_households
              WHERE @number(q_western_western) = 1
    UNION ALL SELECT row_id, export_id, 'c8', 'max_amount', max_amount FROM exported_households
              WHERE @answered(min_amount)
    UNION ALL SELECT row_id, export_id, 'c9', unnest(['name_questionnaire', 'household_relationship']),
                     unnest([name_questionnaire, household_relationship]) FROM exported_households
              WHERE @has(household_head, 'no')
    UNION ALL SELECT row_id, export_id, 'c9', 'age_hhead', age_hhead FROM exported_households
              WHERE @has(household_head, 'yes')
)
SELECT row_id, rule_id, column_name, export_id
FROM due SEMI JOIN asked_columns USING (export_id, column_name)
WHERE NOT @answered(cell)
