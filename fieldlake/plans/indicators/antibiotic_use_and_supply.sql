-- The rows that health.antibiotic_use_and_supply must return.
WITH homes AS (
    SELECT * FROM exported_households WHERE survey = 'amr' AND is_latest AND approved
    QUALIFY row_id = min(row_id) OVER (PARTITION BY export_id, root)
), dosing AS (
    SELECT lower(lga_name) AS lga,
           count(*) FILTER (@has(given_child_antibiotics, 'yes') OR @has(given_child_antibiotics, 'no')) AS asked,
           count(*) FILTER (@has(given_child_antibiotics, 'yes')) AS dosed
    FROM child_rows JOIN homes USING (export_id, root) WHERE lga_name IS NOT NULL GROUP BY ALL
), supply AS (
    SELECT lower(lga_decoded) AS lga, count(*) AS shops,
           count(*) FILTER (stock_azithromycin IN ('1', '1.0')) AS stocking,
           count(*) FILTER (@has(selling, 'no')) AS selling_freely
    FROM decoded_shops
    WHERE is_latest AND (approved OR (blank_is_approved AND _validation_status IS NULL)) AND lga_decoded IS NOT NULL
    GROUP BY ALL
)
SELECT lga, coalesce(asked, 0) AS child_count, coalesce(dosed, 0) AS dosed_count,
       dosed / nullif(asked, 0) AS dosed_share,
       coalesce(shops, 0) AS shop_count, coalesce(stocking, 0) AS azithromycin_shops,
       coalesce(selling_freely, 0) AS no_prescription_shops
FROM dosing FULL JOIN supply USING (lga)
