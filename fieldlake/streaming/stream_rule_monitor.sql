-- The rows that treatments.stream_rule_monitor must return.
SELECT export_id, rule_id, count(*) FILTER (due) AS due_rows,
       count(*) FILTER (due AND NOT @answered(cell)) AS failed_rows,
       min(row_id) FILTER (due AND NOT @answered(cell)) AS first_failed_row_id
FROM (SELECT export_id, row_id, unnest(['m1', 'm2', 'm3', 'm4', 'm5']) AS rule_id,
             unnest([drug_offer, swallow, not_offered, child_reaction1, card_image_url]) AS cell,
             unnest([true, @has(drug_offer, 'yes'), @has(drug_offer, 'no'), @has(ns_reaction, 'yes'),
                 @answered(card_image)]) AS due
      FROM treatment_rows)
GROUP BY export_id, rule_id
