-- The rows that values.normalize_interview_times must return.
WITH parsed AS (
    SELECT *, @clock(starttime) AS start_local, @clock(endtime) AS end_local, @clock(_submission_time) AS submitted_at
    FROM household_rows
)
SELECT row_id, @date(starttime) AS start_date, @date(date_of_consent) AS consent_date, start_local, end_local,
       submitted_at,
       strftime(date_trunc('second', start_local + to_milliseconds(499 + second(start_local) % 2)),
           '%Y-%m-%d %H:%M:%S+00')
           AS start_legacy,
       (list_count([starttime, endtime, _submission_time]) - list_count([start_local, end_local,
           submitted_at]))::INTEGER
           AS bad_clocks
FROM parsed
