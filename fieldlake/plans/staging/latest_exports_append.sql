-- The rows that append.latest_exports_append must return.
SELECT sheet, row_id, export_id, concat(uuid, '_', place) AS concatenated_id
FROM checked_keys k JOIN dated_exports e USING (export_id)
WHERE k.survey = 'mortality'
WINDOW same_id AS (PARTITION BY sheet, concatenated_id)
QUALIFY bool_and(is_latest) OVER same_id AND k.export_age = min(k.export_age) OVER same_id
