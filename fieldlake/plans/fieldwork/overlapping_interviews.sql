-- The rows that timing.overlapping_interviews must return.
SELECT a.row_id, a.export_id, a.enum_id, a.start_local, a.end_local, count(*) AS overlap_count
FROM clocked_households a JOIN clocked_households b USING (export_id, enum_id)
WHERE a.duration_ms > 0 AND b.duration_ms > 0 AND a.row_id <> b.row_id
  AND a.start_local < b.end_local AND b.start_local < a.end_local
GROUP BY ALL
