-- The rows that changes.issue_lifecycle must return.
WITH shown AS (
    SELECT * FROM (
        SELECT round_name, root, export_id, export_age, is_latest,
               unnest(['settlement_type', 'household_headname', 'unique_code', 'age_hhead']) AS column_name,
               unnest([settlement_type, household_headname, unique_code, age_hhead]) AS cell
        FROM exported_households WHERE root IS NOT NULL AND @has(signed_consent, 'yes'))
    WHERE NOT @answered(cell)
), still_held AS (SELECT DISTINCT round_name, root, true AS held FROM exported_households WHERE is_latest)
SELECT round_name, root AS root_uuid, column_name, arg_min(export_id, export_age) AS first_export_id,
       arg_max(export_id, export_age) AS last_export_id, count(DISTINCT export_id)::INTEGER AS export_count,
       CASE WHEN bool_or(is_latest) THEN 'open' WHEN bool_or(held) THEN 'fixed' ELSE 'removed' END AS outcome
FROM shown LEFT JOIN still_held USING (round_name, root)
GROUP BY round_name, root, column_name
