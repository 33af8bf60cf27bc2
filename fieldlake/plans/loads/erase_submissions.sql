-- The rows that erasure.erase_submissions must return.
WITH used AS (
    SELECT * FROM checked_keys SEMI JOIN sound_exports USING (export_id) WHERE survey = 'amr'
), stored AS (
    SELECT 'bronze' AS layer, sheet, root FROM used
    UNION ALL SELECT 'silver', sheet, root FROM used GROUP BY sheet, root, code
    UNION ALL SELECT unnest(['gold', 'restricted']), sheet, root
    FROM used WHERE root_approved GROUP BY sheet, root, code
), reasons AS (
    SELECT r.root,
           CASE WHEN h.row_id IS NULL THEN 'deleted' WHEN @has(h.signed_consent, 'no') THEN 'no_consent' END AS reason
    FROM (SELECT root, arg_max(round_name, export_age) AS round_name FROM used GROUP BY root) r
    JOIN (SELECT round_name, arg_max(export_id, export_age) AS export_id FROM used GROUP BY round_name) n
        USING (round_name)
    LEFT JOIN household_rows h ON h.export_id = n.export_id AND h.root = r.root
), counted AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER (PARTITION BY layer, sheet) AS table_rows_left
    FROM stored JOIN reasons USING (root)
)
SELECT root AS root_uuid, layer, sheet, reason, count(*) AS rows_erased, table_rows_left
FROM counted WHERE reason IS NOT NULL
GROUP BY ALL
