-- The rows that keys.identity_conflicts must return.
WITH known AS (SELECT * FROM exported_households QUALIFY row_id = max(row_id) OVER (PARTITION BY export_id, _uuid)),
met AS (
    SELECT h.export_id, h._uuid,
           CASE WHEN k.row_id IS NULL THEN 'new' WHEN k._index IS NOT DISTINCT FROM h._index THEN 'update'
               ELSE 'conflict' END AS kind
    FROM exported_households h LEFT JOIN known k ON k.export_id = h.previous_export_id AND k._uuid = h._uuid
    WHERE h._uuid IS NOT NULL
)
SELECT export_id, count(*) FILTER (kind = 'new') AS new_rows, count(*) FILTER (kind = 'update') AS update_rows,
       count(*) FILTER (kind = 'conflict') AS conflict_rows, conflict_rows > 0 AS blocked,
       array_to_string(list_sort(list(DISTINCT _uuid) FILTER (kind = 'conflict'))[:5], ',') AS examples
FROM met GROUP BY export_id
