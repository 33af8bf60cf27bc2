-- The rows that extracts.export_labelled_stages must return.
SELECT row_id, export_id,
       coalesce(replace(upper(arg_min(state_decoded, row_id) OVER (PARTITION BY export_id)), ' ', '_'), 'UNKNOWN_STATE')
           AS state_label,
       CASE WHEN prefix IN ('B', 'C1') THEN 'BASELINE' ELSE coalesce(prefix, 'UNKNOWN_CYCLE') END AS cycle_label,
       unique_code AS household_code, comment_end AS remarks
FROM decoded_households JOIN export_prefixes USING (export_id)
