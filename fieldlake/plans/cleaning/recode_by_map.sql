-- The rows that by_map.recode_by_map must return.
WITH answers AS (
    SELECT survey, sheet, column_name, cell_value, count(*) AS row_count
    FROM filled_cells JOIN export_sheets USING (export_id, sheet) GROUP BY ALL
)
SELECT map_id, cell_value, db_name, @recoded(cell_value) AS recoded_value, row_count,
       recoded_value IS DISTINCT FROM cell_value AS changed
FROM answers JOIN maps_in_force m USING (survey, sheet, column_name)
WHERE m.recode <> '' AND NOT m.is_identifier
