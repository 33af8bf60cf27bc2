-- The rows that by_map.truncate_long_text must return.
SELECT map_id, row_id, export_id, sheet, db_name, length(cell_value)::INTEGER AS full_length,
       if(is_identifier, '***', left(cell_value, max_length)) AS stored_value
FROM filled_cells JOIN export_sheets USING (export_id, sheet) JOIN maps_in_force USING (survey, sheet, column_name)
WHERE survey = 'coverage' AND max_length > 0 AND length(cell_value) > max_length
