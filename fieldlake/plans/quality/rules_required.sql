-- The rows that skip_logic.rules_required must return.
SELECT row_id, column_name, export_id, if(@answered(cell), 'digits', 'blank') AS problem
FROM (SELECT *, @clean(cell_value) AS cell, column_name IN ('household_headname', 'username', 'ward_name') AS is_text
      FROM raw_cells SEMI JOIN export_sheets USING (export_id, sheet) WHERE sheet = 'households')
SEMI JOIN asked_columns USING (export_id, column_name)
WHERE (is_text OR column_name IN ('settlement_type', 'unique_code', 'enum_id', 'date_of_consent', 'latitude',
    'survey_cycle'))
  AND (NOT @answered(cell) OR (is_text AND @digits(cell)))
