-- The rows that keys.duplicate_codes must return.
WITH repeated AS (
    SELECT export_id, sheet, column_name, cell_value, count(*) AS holders
    FROM filled_cells
    WHERE sheet || '.' || column_name IN ('households.unique_code', 'pharmacies.unique_code', 'mothers.mother_id',
                                          'children.child_id', 'children.sample_barcode_no', 'pregnancies.preg_id')
    GROUP BY ALL HAVING holders > 1
)
SELECT export_id, sheet, column_name, count(*) AS code_count, sum(holders)::BIGINT AS row_count,
       array_to_string(list_sort(list(cell_value))[:25], ', ') AS examples, count(*) > 25 AS has_more
FROM repeated GROUP BY ALL
