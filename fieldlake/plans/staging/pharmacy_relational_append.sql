-- The rows that append.pharmacy_relational_append must return.
SELECT row_id, export_id, concat(_uuid, '_', _index) AS concatenated_id, unique_code AS pharmacy_code,
       lga_decoded AS lga,
       name_pharmacist AS pharmacist_name, phonenumber AS enumerator_phone_number, @date(starttime) AS start_time
FROM decoded_shops
QUALIFY export_age = min(export_age) OVER (PARTITION BY concatenated_id)
