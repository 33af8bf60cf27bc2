-- The rows that health.treatment_coverage_rollup must return.
WITH homes AS (
    SELECT export_id, _uuid, round_name, coalesce(lga_decoded, '(blank)') AS district,
           coalesce(ward_decoded, '(blank)') AS area
    FROM decoded_households WHERE is_latest AND approved
    QUALIFY row_id = min(row_id) OVER (PARTITION BY export_id, _uuid)
), counted AS (
    SELECT unnest(['ward', 'lga', 'round']) AS area_level, round_name, unnest([district, district, '(all)']) AS lga,
           unnest([area, '(all)', '(all)']) AS ward, @has(drug_offer, 'yes') AS offered,
           @has(swallow, 'yes') AS swallowed
    FROM treatment_rows t JOIN homes h ON h.export_id = t.export_id AND h._uuid = t._submission__uuid
    WHERE t.approved
)
SELECT area_level, round_name, lga, ward, count(*) AS child_count, count(*) FILTER (offered) AS offered_count,
       count(*) FILTER (offered AND swallowed) AS swallowed_count, swallowed_count / child_count AS coverage_rate
FROM counted GROUP BY area_level, round_name, lga, ward
