-- The rows that append.mortality_append_restart must return.
SELECT *, staged_rows - stored_rows AS skipped_rows
FROM (SELECT export_id, sheet,
             (SELECT count(*) FROM checked_keys k WHERE k.export_id = e.export_id AND k.sheet = e.sheet) AS staged_rows,
             (SELECT count(*) FROM first_arrivals a WHERE a.export_id = e.export_id AND a.sheet = e.sheet)
                 AS stored_rows
      FROM export_sheets e WHERE survey = 'mortality')
