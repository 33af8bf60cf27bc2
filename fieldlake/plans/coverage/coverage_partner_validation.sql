-- The rows that extracts.coverage_partner_validation must return.
WITH homes AS (
    SELECT export_id, _uuid AS _submission__uuid FROM exported_households WHERE survey = 'coverage' AND approved
), t AS (FROM treatment_rows SEMI JOIN homes USING (export_id, _submission__uuid) WHERE approved),
n AS (FROM net_rows SEMI JOIN homes USING (export_id, _submission__uuid) WHERE approved),
failures(row_id, export_id, rule_id, column_name, cell) AS (
    SELECT row_id, export_id, 't1', 'child_names11', child_names11 FROM t WHERE NOT @answered(child_names11)
    UNION ALL SELECT row_id, export_id, 't2', 'drug_offer', drug_offer FROM t WHERE NOT @answered(drug_offer)
    UNION ALL SELECT row_id, export_id, 't3', 'swallow', swallow FROM t
              WHERE @has(drug_offer, 'yes') AND NOT @answered(swallow)
    UNION ALL SELECT row_id, export_id, 't4', 'swallow', swallow FROM t
              WHERE @has(drug_offer, 'no') AND @answered(swallow)
    UNION ALL SELECT row_id, export_id, 't5', 'other_not_offered', other_not_offered FROM t
              WHERE @has(not_offered, 'other') AND NOT @answered(other_not_offered)
    UNION ALL SELECT row_id, export_id, 't6', 'card_image', card_image FROM t
              WHERE NOT @has(card_avail, 'yes') AND @answered(card_image)
    UNION ALL SELECT row_id, export_id, 't7', 'not_offered_unaware', not_offered_unaware FROM t
              WHERE lower(not_offered_unaware) NOT IN ('0', '1', '0.0', '1.0', 'yes', 'no', 'nan', 'none')
    UNION ALL SELECT row_id, export_id, 'n1', 'no_sleep_net', no_sleep_net FROM n
              WHERE @has(under_mosquito_net, 'no') AND NOT @answered(no_sleep_net)
    UNION ALL SELECT row_id, export_id, 'n2', 'other_net', other_net FROM n
              WHERE NOT @has(no_sleep_net, 'other') AND @answered(other_net)
    UNION ALL SELECT row_id, export_id, 'n3', 'no_sleep_net_too_hot', no_sleep_net_too_hot FROM n
              WHERE lower(no_sleep_net_too_hot) NOT IN ('0', '1', '0.0', '1.0', 'yes', 'no', 'nan', 'none')
)
SELECT if(rule_id LIKE 't%', 'treatments', 'nets') AS sheet, row_id, rule_id, export_id,
       if(rule_id IN ('t7', 'n3'), 'standardization', 'completeness') AS check_type, column_name,
       if(rule_id IN ('t1', 't6') AND cell IS NOT NULL, '***', cell) AS cell_value,
       rule_id IN ('t1', 't6') AS value_masked
FROM failures
