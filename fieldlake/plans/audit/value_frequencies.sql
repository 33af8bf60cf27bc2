-- The rows that frequencies.value_frequencies must return.
SELECT survey, column_name, cell_value, count(*) AS value_count
FROM raw_cells JOIN export_sheets USING (export_id, sheet)
WHERE sheet = 'households' AND @strip(cell_value) <> '' AND NOT starts_with(column_name, '_')
  AND column_name NOT IN ('meta_rootuuid', 'unique_code', 'household_no', 'starttime', 'endtime', 'start_time',
                          'date_of_consent', 'comment_end', 'username', 'phonenumber', 'witness_name',
                          'household_headname',
                          'name_questionnaire', 'phone_no', 'latitude', 'longitude', 'audio_url')
GROUP BY ALL
