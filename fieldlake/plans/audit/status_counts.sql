-- The rows that frequencies.status_counts must return.
WITH main AS (
    SELECT k.*, k.approved OR (k.status IS NULL AND e.blank_is_approved) AS passes
    FROM checked_keys k JOIN exports e USING (export_id) WHERE parent_sheet IS NULL
), totals AS (
    SELECT export_id, count(*) AS total_rows, count(DISTINCT root) FILTER (passes) AS approved_roots FROM main
    GROUP BY ALL
)
SELECT export_id, coalesce(status, '(blank)') AS validation_status, survey, count(*) AS row_count, total_rows,
       totals.approved_roots
FROM main JOIN totals USING (export_id) GROUP BY ALL
