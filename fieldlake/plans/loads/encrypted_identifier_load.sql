-- The rows that encrypted.encrypted_identifier_load must return.
WITH history AS (
    SELECT survey, sheet, root, code, column_name, count(DISTINCT cell_value) AS bronze_values
    FROM loaded_keys JOIN filled_cells USING (sheet, row_id)
    GROUP BY ALL
), answers AS (
    SELECT *, @recoded(cell_value) AS answer
    FROM gold_keys
    JOIN followed_maps m USING (export_id, survey, sheet)
    JOIN filled_cells USING (export_id, sheet, row_id, column_name)
    WHERE is_identifier
)
SELECT survey, sheet, root AS root_uuid, code AS row_code, db_name, export_id,
       CASE WHEN db_type IS DISTINCT FROM 'DOUBLE' THEN answer END AS text_value,
       CASE WHEN db_type = 'DOUBLE' THEN @number(answer) END AS number_value, bronze_values
FROM answers JOIN history USING (survey, sheet, root, code, column_name)
WHERE text_value IS NOT NULL OR number_value IS NOT NULL
