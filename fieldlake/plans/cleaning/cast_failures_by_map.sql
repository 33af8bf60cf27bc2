-- The rows that by_map.cast_failures_by_map must return.
WITH recoded AS (
    SELECT export_id, row_id, map_id, db_name, db_type, is_identifier, @recoded(cell_value) AS answer
    FROM filled_cells
    JOIN checked_keys USING (sheet, row_id, export_id)
    JOIN maps_in_force m USING (survey, sheet, column_name)
    WHERE approved AND NOT ends_with(db_name, 'phone_number')
)
SELECT export_id, map_id, db_name, db_type, count(*) AS failure_count, min(row_id) AS first_row_id,
       if(is_identifier, '***', arg_min(answer, row_id)) AS first_value, is_identifier AS value_masked
FROM recoded
WHERE answer IS NOT NULL AND CASE db_type
    WHEN 'INT' THEN @whole(answer, INTEGER) IS NULL
    WHEN 'BIGINT' THEN @whole(answer, BIGINT) IS NULL
    WHEN 'DOUBLE' THEN @number(answer) IS NULL
    WHEN 'DATE' THEN @date(answer) IS NULL
    WHEN 'TIMESTAMP_NTZ' THEN @clock(answer) IS NULL END
GROUP BY export_id, map_id, db_name, db_type, is_identifier
