-- The rows that surveys.split_identifiers must return.
SELECT root AS root_uuid, username AS enumerator_name, phonenumber AS enumerator_phone_number,
       household_headname AS household_name, name_questionnaire AS respondent_name, witness_name,
       @integer_text(phone_no) AS phone_number, @number(h.latitude) AS latitude, @number(h.longitude) AS longitude,
       audio_url
FROM exported_households h
WHERE survey = 'mortality' AND is_latest AND approved AND root IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY root)
