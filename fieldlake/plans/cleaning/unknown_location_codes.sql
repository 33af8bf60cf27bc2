-- The rows that places.unknown_location_codes must return.
WITH cells(export_id, column_name, cell, decoded, label) AS (
    SELECT export_id, 'lgas', lgas, lga_decoded, @listed_label(lgas, lga) FROM decoded_households h
    UNION ALL SELECT export_id, 'wards', wards, ward_decoded, @listed_label(wards, ward) FROM decoded_households h
    UNION ALL SELECT export_id, 'community_name', community_name, community_decoded,
                     @listed_label(community_name, settlement) FROM decoded_households h
    UNION ALL SELECT export_id, 'lgas', lgas, lga_decoded, @listed_label(lgas, lga) FROM decoded_shops h
)
SELECT export_id, column_name, count(*) AS filled_rows, count(label) AS matched_rows,
       count(*) FILTER (@digits(decoded)) AS unknown_rows,
       string_agg(DISTINCT decoded, ',' ORDER BY decoded) FILTER (@digits(decoded)) AS unknown_codes
FROM cells WHERE cell IS NOT NULL GROUP BY ALL
