-- The rows that surveys.pharmacy_layered_load must return.
SELECT root AS root_uuid, export_id, unique_code AS pharmacy_code, lga_decoded AS lga, default_cycle AS cycle,
       @date(starttime) AS start_time, @date(s.training_year) AS training_year,
       @whole(s.age, INTEGER) AS pharmacist_age,
       @yes_no(signed_consent) AS consent, @flag(s.stock_azithromycin, 'Yes', 'No') AS stock_azithromycin,
       CASE lower(gender) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' ELSE gender END AS pharmacist_gender,
       _uuid || '_' || _index AS concatenated_id
FROM decoded_shops s SEMI JOIN sound_exports USING (export_id)
WHERE approved OR (blank_is_approved AND _validation_status IS NULL)
QUALIFY export_age = max(export_age) OVER (PARTITION BY root)
