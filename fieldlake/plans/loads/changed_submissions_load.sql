-- The rows that refresh.changed_submissions_load must return.
WITH turns AS (
    SELECT export_id, row_number() OVER (ORDER BY is_latest, export_age) AS turn FROM sound_exports
), delivered AS (
    SELECT export_id, root, turn FROM loaded_keys JOIN turns USING (export_id)
    WHERE parent_sheet IS NULL
    WINDOW sightings AS (PARTITION BY survey, root ORDER BY turn)
    QUALIFY row_number() OVER sightings = 1
         OR uuid IS DISTINCT FROM lag(uuid) OVER sightings OR status IS DISTINCT FROM lag(status) OVER sightings
)
SELECT survey, sheet, root AS root_uuid, code AS row_code, arg_max(export_id, turn) AS export_id,
       arg_max([uuid], turn)[1] AS submission_uuid, arg_max(export_id, turn) FILTER (is_gold) AS gold_export_id
FROM loaded_keys JOIN delivered USING (export_id, root)
GROUP BY survey, sheet, root, code
