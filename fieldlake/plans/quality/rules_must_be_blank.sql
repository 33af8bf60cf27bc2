-- The rows that skip_logic.rules_must_be_blank must return.
WITH ruled_out(row_id, export_id, rule_id, column_name, cell) AS (
    SELECT row_id, export_id, 'b1', 'witness_name', witness_name FROM exported_households WHERE @has(witness, 'no')
    UNION ALL SELECT row_id, export_id, 'b2', 'shared_toilet', shared_toilet FROM exported_households
              WHERE @has(toilet_facility, 'no_toilet')
    UNION ALL SELECT row_id, export_id, 'b3', 'no_consent_reason', no_consent_reason FROM exported_households
              WHERE @has(signed_consent, 'yes')
    UNION ALL SELECT row_id, export_id, 'b4', 'other_water_source', other_water_source FROM exported_households
              WHERE NOT @has(water_source, 'others')
    UNION ALL SELECT row_id, export_id, 'b5', unnest(['min_amount', 'max_amount']), unnest([min_amount, max_amount])
              FROM exported_households WHERE NOT @has(willingness, 'yes')
)
SELECT row_id, rule_id, column_name, export_id
FROM ruled_out SEMI JOIN asked_columns USING (export_id, column_name)
WHERE @answered(cell)
