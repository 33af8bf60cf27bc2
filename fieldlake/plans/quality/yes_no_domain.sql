-- The rows that skip_logic.yes_no_domain must return.
SELECT sheet, row_id, column_name, export_id, cell_value
FROM filled_cells
WHERE lower(cell_value) NOT IN ('0', '1', '0.0', '1.0', 'yes', 'no', 'nan', 'none')
  AND (column_name IN ('electricity', 'television', 'refrigerator', 'fan', 'electric_iron', 'genset', 'bank_account',
                       'watch', 'own_phone', 'radio', 'bicycle', 'computer')
       OR starts_with(column_name, 'no_sleep_net_') OR starts_with(column_name, 'not_offered_'))
