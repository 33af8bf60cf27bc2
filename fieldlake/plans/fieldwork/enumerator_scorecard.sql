-- The rows that timing.enumerator_scorecard must return.
SELECT round_name, coalesce(h.enum_id, '(blank)') AS enum_id, count(*) AS interview_count,
       count(*) FILTER (_validation_status = 'validation_status_not_approved') AS rejected_count,
       count(duration_ms) AS timed_count, count(*) FILTER (duration_ms < 15 * 60000) AS rushed_count,
       median(duration_ms / 60000) AS median_minutes,
       count(*) FILTER (hour(start_local) < 6 OR hour(start_local) >= 20) AS night_count,
       count(DISTINCT start_local::DATE) AS days_worked
FROM clocked_households h GROUP BY ALL
