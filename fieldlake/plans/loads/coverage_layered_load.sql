-- The rows that surveys.coverage_layered_load must return.
WITH filled AS (
    SELECT export_id FROM checked_keys WHERE approved AND root_approved GROUP BY export_id
    HAVING count(DISTINCT sheet) = 4
)
SELECT t.root AS root_uuid, t.child_idd AS child_id, t.export_id, h.unique_code AS household_code,
       h.lga_decoded AS lga, h.ward_decoded AS ward, h.community_decoded AS community,
       h._uuid || '_' || coalesce(h._index, '') AS concatenated_id,
       CASE WHEN prefix IN ('B', 'C1') THEN 'Baseline' WHEN prefix = 'C2' THEN 'Second' WHEN prefix = 'C3' THEN 'Third'
            WHEN prefix = 'C4' THEN 'Fourth' ELSE prefix END AS cycle,
       TRY_CAST(@age_text(t.child_names11) AS SMALLINT) AS child_age, t.drug_offer AS child_drug,
       @flag(t.not_offered_unaware, 'yes', 'no') AS not_offered_unaware
FROM treatment_rows t
SEMI JOIN sound_exports USING (export_id)
SEMI JOIN filled USING (export_id)
JOIN decoded_households h USING (export_id, root)
JOIN export_prefixes USING (export_id)
WHERE t.approved AND h.approved
QUALIFY h.export_age = max(h.export_age) OVER (PARTITION BY t.root, t.child_idd)
