-- The rows that values.blank_policy_profile must return.
WITH questions AS (
    SELECT DISTINCT table_name AS sheet, column_name FROM information_schema.columns
    WHERE data_type = 'VARCHAR' AND table_name IN (
        'households', 'mothers', 'children', 'pregnancies', 'rosters', 'nets', 'treatments', 'pharmacies')
), spelt AS (SELECT *, coalesce(@strip(cell_value), '') AS spelling FROM raw_cells)
SELECT sheet, column_name, count(row_id) AS row_count, count(row_id) FILTER (cell_value IS NULL) AS raw_blanks,
       count(*) FILTER (spelling = '') AS audit_blanks,
       count(*) FILTER (spelling IN ('', 'nan', 'None')) AS cell_blanks,
       count(*) FILTER (lower(spelling) IN ('', 'nan')) AS recode_blanks,
       count(*) FILTER (lower(spelling) IN ('', 'nan', 'none', 'na')) AS rule_blanks
FROM questions LEFT JOIN spelt USING (sheet, column_name)
GROUP BY sheet, column_name
