-- The rows that reconcile.legacy_layered_parity must return.
WITH appended AS (
    SELECT * FROM decoded_shops QUALIFY export_age = min(export_age) OVER (PARTITION BY concat(_uuid, '_', _index))
), legacy AS (
    SELECT *, count(*) OVER (PARTITION BY root) AS copies FROM appended WHERE root IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY export_age DESC, row_id DESC) = 1
), silver AS (
    SELECT * FROM decoded_shops SEMI JOIN sound_exports USING (export_id)
    QUALIFY export_age = max(export_age) OVER (PARTITION BY root)
)
SELECT root AS root_uuid, coalesce(copies, 0) AS legacy_rows, s.row_id IS NOT NULL AS in_silver,
       CASE WHEN copies > 0 AND in_silver THEN nullif(concat_ws(',',
           if(l._validation_status IS DISTINCT FROM s._validation_status, '_validation_status', NULL),
           if(l.age IS DISTINCT FROM s.age, 'age', NULL),
           if(l.lgas IS DISTINCT FROM s.lgas, 'lgas', NULL),
           if(l.unique_code IS DISTINCT FROM s.unique_code, 'unique_code', NULL)), '') END AS differing_columns,
       CASE WHEN NOT in_silver THEN 'only_legacy' WHEN legacy_rows = 0 THEN 'only_silver'
            WHEN differing_columns IS NOT NULL THEN 'differs' WHEN legacy_rows > 1 THEN 'duplicated'
                ELSE 'same' END AS verdict
FROM legacy l FULL JOIN silver s USING (root)
