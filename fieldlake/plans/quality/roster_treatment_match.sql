-- The rows that consistency.roster_treatment_match must return.
WITH listed AS (
    SELECT export_id, _submission__uuid AS submission_uuid, child_label, count(*) AS listed,
           count(*) FILTER (@number(is_eligible) = 1) AS eligible
    FROM roster_rows GROUP BY ALL
), asked AS (
    SELECT export_id, _submission__uuid AS submission_uuid, child_names11 AS child_label, count(*) AS asked
    FROM treatment_rows GROUP BY ALL
)
SELECT export_id, submission_uuid, child_label, coalesce(l.listed, 0) AS listed_count,
       coalesce(l.eligible, 0) AS eligible_count, coalesce(a.asked, 0) AS asked_count,
       CASE WHEN listed_count = 0 THEN 'not_listed' WHEN eligible_count = 0 THEN 'not_eligible'
            WHEN asked_count < eligible_count THEN 'not_asked' ELSE 'asked_twice' END AS problem
FROM listed l FULL JOIN asked a USING (export_id, submission_uuid, child_label)
WHERE submission_uuid IS NOT NULL AND child_label IS NOT NULL AND asked_count <> eligible_count
