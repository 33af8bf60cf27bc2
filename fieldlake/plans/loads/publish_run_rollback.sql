-- The rows that drills.publish_run_rollback must return.
WITH runs AS (
    SELECT export_id, export_age > min(export_age) OVER (PARTITION BY round_name) AS in_run_two
    FROM sound_exports WHERE survey = 'amr'
), sizes AS (
    SELECT s.sheet, count(*) FILTER (NOT in_run_two) AS rows_one, count(*) FILTER (in_run_two) AS rows_two,
           count(DISTINCT (root, code)) FILTER (NOT in_run_two) AS keys_one,
           count(DISTINCT (root, code)) FILTER (in_run_two) AS keys_two,
           count(DISTINCT (root, code)) FILTER (root IS NOT NULL) AS keys_both
    FROM (VALUES ('households'), ('mothers'), ('children')) s(sheet)
    LEFT JOIN (FROM checked_keys JOIN runs USING (export_id)) USING (sheet)
    GROUP BY s.sheet
)
SELECT 'after_first' AS moment, 'bronze' AS layer, sheet, rows_one AS row_count, 0 AS run_two_rows FROM sizes
UNION ALL SELECT 'after_failure', 'bronze', sheet, rows_one + rows_two, rows_two FROM sizes
UNION ALL SELECT 'after_retry', 'bronze', sheet, rows_one + 2 * rows_two, 2 * rows_two FROM sizes
UNION ALL SELECT unnest(['after_first', 'after_failure']), 'silver', sheet, keys_one, 0 FROM sizes
UNION ALL SELECT 'after_retry', 'silver', sheet, keys_both, keys_two FROM sizes
