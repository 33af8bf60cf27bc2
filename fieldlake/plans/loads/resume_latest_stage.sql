-- The rows that drills.resume_latest_stage must return.
SELECT row_id, round_name, export_id, unique_code AS household_code, phone_no, hh_education_level
FROM households JOIN exports USING (export_id)
WHERE survey = 'coverage'
QUALIFY export_id = max(export_id) OVER (PARTITION BY round_name)
