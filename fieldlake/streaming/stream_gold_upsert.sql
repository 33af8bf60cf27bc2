-- The rows that households.stream_gold_upsert must return.
SELECT root AS root_uuid, export_id, row_id, _uuid AS submission_uuid, unique_code AS household_code,
       @whole(age_hhead, INTEGER) AS household_age, @clock(starttime) AS start_time, water_source
FROM exported_households
WHERE approved AND root IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY root ORDER BY export_age DESC, row_id DESC) = 1
