-- The rows that frequencies.top_values must return.
SELECT export_id, sheet, column_name, cell_value, count(*) AS value_count,
       row_number() OVER (PARTITION BY export_id, sheet, column_name ORDER BY count(*) DESC, cell_value)::INTEGER
           AS value_rank,
       count(*) OVER (PARTITION BY export_id, sheet, column_name) AS distinct_values
FROM filled_cells JOIN export_sheets USING (export_id, sheet)
WHERE survey = 'mortality' AND CASE sheet
    WHEN 'mothers' THEN column_name IN ('mother_age', 'education_level', 'birth_month', 'c_alive', 'c_dead', 'p_count')
    WHEN 'pregnancies' THEN starts_with(column_name, 'q1') AND column_name <> 'q116_child_name' END
GROUP BY export_id, sheet, column_name, cell_value
QUALIFY value_rank <= 30
