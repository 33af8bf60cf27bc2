-- The rows that households.stream_daily_submissions must return.
SELECT round_name, uploaded::DATE AS submission_day, count(DISTINCT root) AS submission_count,
       count(DISTINCT root) FILTER (uploaded > @clock(endtime) + INTERVAL 72 HOUR) AS late_count
FROM (SELECT *, @clock(_submission_time) AS uploaded FROM exported_households)
WHERE root IS NOT NULL AND uploaded IS NOT NULL GROUP BY ALL
