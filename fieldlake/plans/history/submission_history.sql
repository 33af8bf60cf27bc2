-- The rows that changes.submission_history must return.
WITH lasts AS (
    SELECT * FROM exported_households WHERE root IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY export_id, root)
), runs AS (
    SELECT *, export_no - row_number() OVER (PARTITION BY round_name, root, _uuid, _validation_status
               ORDER BY export_no) AS run
    FROM lasts
)
SELECT round_name, root AS root_uuid,
       row_number() OVER (PARTITION BY round_name, root ORDER BY min(export_no))::INTEGER AS version_no,
       _uuid AS submission_uuid, _validation_status AS validation_status, count(*)::INTEGER AS export_count,
       min(exported_at) AS valid_from, last(next_exported_at ORDER BY export_no) AS valid_to
FROM runs GROUP BY round_name, root, _uuid, _validation_status, run
