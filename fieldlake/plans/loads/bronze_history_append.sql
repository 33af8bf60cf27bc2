-- The rows that drills.bronze_history_append must return.
SELECT run_id, row_id, export_id,
       if(run_id = 'r1', TIMESTAMPTZ '2026-07-01 00:00:00+00', TIMESTAMPTZ '2026-07-02 00:00:00+00') AS ingested_at,
       form_code AS source_asset, root AS meta_rootuuid, phonenumber, s.age, _validation_status AS validation_status
FROM (SELECT *, unnest(if(is_latest, ['r1', 'r2'], ['r1'])) AS run_id FROM decoded_shops) s
