-- The rows that consistency.multi_select_consistency must return.
WITH answers AS (
    SELECT q.export_id, q.column_name AS question, substr(o.column_name, length(q.column_name) + 2) AS choice,
           @has(q.cell_value, choice) AS chosen, coalesce(@clean(o.cell_value) IN ('1', '1.0'), false) AS flagged
    FROM filled_cells q JOIN raw_cells o USING (sheet, row_id)
    WHERE q.column_name IN ('q_western', 'no_sleep_net', 'not_offered', 'stock')
      AND starts_with(o.column_name, q.column_name || '_') AND @answered(q.cell_value)
)
SELECT export_id, question, choice, count(*) AS answered_rows, count(*) FILTER (chosen) AS chosen_rows,
       count(*) FILTER (flagged) AS flagged_rows, count(*) FILTER (chosen AND NOT flagged) AS chosen_only,
       count(*) FILTER (flagged AND NOT chosen) AS flagged_only
FROM answers GROUP BY ALL
