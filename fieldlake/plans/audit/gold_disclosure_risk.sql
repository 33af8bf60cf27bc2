-- The rows that frequencies.gold_disclosure_risk must return.
SELECT round_name, sum(alike)::BIGINT AS household_count, count(*) AS group_count, min(alike) AS smallest_group,
       count(*) FILTER (alike = 1) AS alone_count,
       coalesce(sum(alike) FILTER (alike < 5), 0)::BIGINT AS under_five_count
FROM (SELECT round_name, count(*) AS alike FROM exported_households WHERE survey = 'amr' AND is_latest AND approved
      GROUP BY round_name, community_label, lower(gender_hh), floor(@whole(age_hhead, INTEGER) / 10))
GROUP BY round_name
