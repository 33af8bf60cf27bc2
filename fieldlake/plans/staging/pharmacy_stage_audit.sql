-- The rows that stage.pharmacy_stage_audit must return.
WITH staged AS (
    SELECT export_id, column_name,
           CASE WHEN column_name IN ('signed_consent', 'antibiotics', 'selling') THEN @yes_no(cell_value)
                WHEN starts_with(column_name, 'stock_') THEN @flag(cell_value, 'Yes', 'No')
                WHEN column_name = 'settlement_type'
                THEN CASE lower(cell_value) WHEN 'rural' THEN 'Rural' WHEN 'urban' THEN 'Urban' ELSE cell_value END
                WHEN column_name = 'gender'
                THEN CASE lower(cell_value) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE cell_value END
                WHEN column_name IN ('drug_shop', 'other_stock') THEN cell_value END AS staged_value
    FROM filled_cells SEMI JOIN export_sheets USING (export_id, sheet)
    WHERE sheet = 'pharmacies'
)
SELECT export_id, column_name, staged_value AS cell_value, count(*) AS value_count,
       row_number() OVER (PARTITION BY export_id, column_name ORDER BY count(*) DESC, staged_value)::INTEGER
           AS value_rank
FROM staged WHERE staged_value IS NOT NULL
GROUP BY export_id, column_name, staged_value
QUALIFY value_rank <= 50
