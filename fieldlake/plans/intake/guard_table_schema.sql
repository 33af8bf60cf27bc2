-- The rows that headers.guard_table_schema must return.
WITH declared AS (
    SELECT survey, sheet, coalesce(list(DISTINCT @column(source_header)) FILTER (source_header <> ''), [])
               AS table_columns
    FROM field_maps GROUP BY ALL
), batches AS (
    SELECT export_id, sheet, list(DISTINCT @column(header)) AS sent
    FROM export_headers WHERE NOT starts_with(header, 'Unnamed:') GROUP BY ALL
), compared AS (
    SELECT export_id, sheet,
           list_sort([c FOR c IN coalesce(sent, []) IF NOT list_contains(table_columns, c)]) AS added,
           [c FOR c IN table_columns IF NOT list_contains(coalesce(sent, []), c)] AS absent
    FROM exports JOIN declared USING (survey) LEFT JOIN batches USING (export_id, sheet)
)
SELECT export_id, sheet, if(len(added) > 0, array_to_string(added, ','), NULL) AS new_columns,
       len(absent)::INTEGER AS absent_count, bool_and(len(added) = 0) OVER (PARTITION BY export_id) AS accepted
FROM compared
