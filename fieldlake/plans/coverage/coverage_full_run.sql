-- The rows that steps.coverage_full_run must return.
WITH extracted AS (
    SELECT t.export_id, count(*) AS pairs,
           count(*) FILTER (NOT @answered(drug_offer) OR (@has(drug_offer, 'yes') AND NOT @answered(swallow))
                            OR (@has(drug_offer, 'no') AND @answered(swallow))) AS failures
    FROM treatment_rows t JOIN household_rows h ON h.export_id = t.export_id AND h._uuid = t._submission__uuid
    WHERE t.approved AND h.approved
    GROUP BY t.export_id
), sizes AS (
    SELECT export_id, count(DISTINCT sheet) FILTER (sheet <> 'rosters') AS filled_sheets,
           count(DISTINCT sheet) FILTER (approved AND root_approved) AS gold_sheets,
           count(*) FILTER (approved AND sheet = 'households') AS approved_households,
           bool_or(is_blank OR is_repeated OR is_orphan) AS broken
    FROM checked_keys GROUP BY export_id
)
SELECT export_id, coalesce(pairs, 0) AS extract_rows, coalesce(failures, 0) AS findings,
       CASE WHEN coalesce(filled_sheets, 0) < 3 THEN 'empty_sheet'
            WHEN failures > 0 THEN 'rule_findings'
            WHEN broken THEN 'bad_keys'
            WHEN gold_sheets < 4 THEN 'empty_gold'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', approved_households, 0) AS gold_households
FROM exports LEFT JOIN extracted USING (export_id) LEFT JOIN sizes USING (export_id)
WHERE survey = 'coverage'
