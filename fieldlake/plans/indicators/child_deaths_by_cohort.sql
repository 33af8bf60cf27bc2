-- The rows that health.child_deaths_by_cohort must return.
WITH births AS (
    SELECT round_name, @whole(q120i_pregnancy_end_year, INTEGER) AS born_in, @has(q124_child_alive, 'no') AS died,
           @whole(q127a_age_at_death_months, INTEGER) AS age_months
    FROM pregnancy_rows SEMI JOIN approved_roots USING (export_id, root) JOIN dated_exports USING (export_id)
    WHERE survey = 'mortality' AND is_latest AND @has(q114_pregnancy_outcome, 'alive')
)
SELECT round_name, born_in - born_in % 5 AS cohort_start, count(*) AS birth_count,
       count(*) FILTER (died) AS death_count,
       count(*) FILTER (died AND age_months = 0) AS neonatal_deaths,
       count(*) FILTER (died AND age_months BETWEEN 0 AND 11) AS infant_deaths,
       count(*) FILTER (died AND age_months BETWEEN 0 AND 59) AS under_five_deaths,
       1000 * under_five_deaths / birth_count AS under_five_per_1000
FROM births WHERE born_in BETWEEN 1980 AND 2026 GROUP BY round_name, cohort_start
