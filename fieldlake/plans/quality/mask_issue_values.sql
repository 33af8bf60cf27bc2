-- The rows that skip_logic.mask_issue_values must return.
WITH findings AS (
    SELECT *, '[' || column_name || '] unexpected value ''' AS opening, '''' AS ending FROM filled_cells
    WHERE column_name IN ('household_head', 'own_phone', 'television')
      AND @answered(cell_value) AND lower(cell_value) NOT IN ('yes', 'no')
    UNION ALL
    SELECT *, '[' || column_name || '] must be text, not integer (got: ''', ''')' FROM filled_cells
    WHERE column_name IN ('household_headname', 'name_questionnaire') AND @digits(cell_value)
), judged AS (
    SELECT *, regexp_matches(lower(opening || cell_value || ending),
                             '\[[^\]]*(name|phone|gps|geopoint|latitude|longitude|altitude|precision|image)[^\]]*\]')
                                 AS value_masked,
           if(value_masked, '***', cell_value) AS shown
    FROM findings
)
SELECT row_id, column_name, shown AS cell_value, value_masked, opening || shown || ending AS issue FROM judged
