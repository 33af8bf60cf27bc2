-- The rows that skip_logic.capped_issue_digest must return.
WITH checked(sheet, row_id, export_id, code, amount) AS (
    SELECT 'households', row_id, export_id, unique_code, age_hhead FROM household_rows
    UNION ALL SELECT 'mothers', row_id, export_id, household_id, mother_age FROM mother_rows
    UNION ALL SELECT 'children', row_id, export_id, householdid, ari_count FROM child_rows
    UNION ALL SELECT 'pregnancies', row_id, export_id, motherid, q120i_pregnancy_end_year FROM pregnancy_rows
), findings AS (
    SELECT *, 'blank_code' AS check_type FROM checked WHERE code IS NULL
    UNION ALL SELECT *, 'type' FROM checked WHERE amount IS NOT NULL AND @whole(amount, INTEGER) IS NULL
)
SELECT sheet, check_type, row_number() OVER (PARTITION BY sheet, check_type ORDER BY row_id)::INTEGER AS finding_no,
       row_id, export_id, count(*) OVER (PARTITION BY sheet, check_type) AS total_findings,
       greatest(total_findings - 20, 0) AS not_shown
FROM findings QUALIFY finding_no <= 20
