-- The rows that values.parse_numeric_answers must return.
SELECT column_name, cell_value, count(*) AS row_count, @number(cell_value) AS as_double,
       @whole(cell_value, INTEGER) AS exact_int, @truncated(cell_value, INTEGER) AS truncated_int,
       coalesce(@number(cell_value) > 0, false) AS is_positive, @digits(cell_value) AS all_digits
FROM filled_cells
WHERE sheet = 'households'
  AND column_name IN ('age_hhead', 'bedroom', 'no_household', 'household_no', 'min_amount', '_gps_precision')
GROUP BY column_name, cell_value
