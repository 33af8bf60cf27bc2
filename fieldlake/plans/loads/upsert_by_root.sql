-- The rows that drills.upsert_by_root must return.
WITH sides AS (
    SELECT * FROM exported_households WHERE root IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY root, export_no = 1 ORDER BY export_age DESC, row_id DESC) = 1
), starting AS (SELECT * FROM sides WHERE export_no = 1), batch AS (SELECT * FROM sides WHERE export_no > 1)
SELECT b.root AS root_uuid, b.export_id, b._uuid AS submission_uuid, b._validation_status AS validation_status,
       b.age_hhead, b.phone_no, s.water_source, if(s.row_id IS NULL, 'inserted', 'updated') AS merge_action
FROM batch b LEFT JOIN starting s USING (root)
UNION ALL
SELECT root, export_id, _uuid, _validation_status, age_hhead, phone_no, water_source, 'kept'
FROM starting ANTI JOIN batch USING (root)
