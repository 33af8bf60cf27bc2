-- The rows that append.amr_reviewed_append must return.
SELECT a.sheet, a.row_id, a.export_id, a.concatenated_id, if(a.sheet = 'households', h.unique_code, a.code) AS row_code
FROM first_arrivals a LEFT JOIN household_rows h USING (row_id)
WHERE a.survey = 'amr'
