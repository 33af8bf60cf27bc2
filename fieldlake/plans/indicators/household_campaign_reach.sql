-- The rows that households.household_campaign_reach must return.
SELECT export_id, root AS root_uuid, household_code,
       (SELECT count(*) FROM roster_rows r WHERE (r.export_id, r.root) = (h.export_id, h.root)
                                             AND is_eligible IN ('1', '1.0')) AS eligible_children,
       (SELECT count(*) FROM treatment_rows t WHERE (t.export_id, t.root) = (h.export_id, h.root)
                                                AND @has(drug_offer, 'yes')) AS children_offered,
       (SELECT count(*) FROM treatment_rows t WHERE (t.export_id, t.root) = (h.export_id, h.root)
                                                AND @has(swallow, 'yes')) AS children_treated,
       (SELECT count(*) FROM net_rows n WHERE (n.export_id, n.root) = (h.export_id, h.root)) AS nets_owned,
       (SELECT count(*) FROM net_rows n WHERE (n.export_id, n.root) = (h.export_id, h.root)
                                          AND @has(under_mosquito_net, 'yes')) AS nets_used
FROM (SELECT export_id, root, arg_min([unique_code], row_id)[1] AS household_code
      FROM exported_households WHERE survey = 'coverage' AND is_latest AND root IS NOT NULL
      GROUP BY export_id, root HAVING bool_or(approved)) h
