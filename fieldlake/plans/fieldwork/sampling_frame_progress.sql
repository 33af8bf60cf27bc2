-- The rows that progress.sampling_frame_progress must return.
WITH planned AS (
    SELECT * FROM code_lines
    WHERE settlement_code IS NOT NULL
      AND round_name IN (SELECT round_name FROM dated_exports WHERE is_latest AND survey = 'coverage')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY round_name, settlement_code)
), visited AS (
    SELECT round_name, community_name AS settlement_code, count(DISTINCT root) AS sent,
           count(DISTINCT root) FILTER (approved) AS passed
    FROM exported_households WHERE is_latest AND survey = 'coverage' AND community_name IS NOT NULL GROUP BY ALL
)
SELECT round_name, settlement_code, line_id IS NOT NULL AS on_list, settlement_label,
       @whole(sample_count, BIGINT) AS planned_count, coalesce(sent, 0) AS submitted_count,
       coalesce(passed, 0) AS approved_count,
       CASE WHEN planned_count > approved_count THEN planned_count - approved_count
           WHEN planned_count IS NOT NULL THEN 0 END
           AS shortfall
FROM planned FULL JOIN visited USING (round_name, settlement_code)
