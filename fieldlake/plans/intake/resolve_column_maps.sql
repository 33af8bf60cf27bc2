-- The rows that headers.resolve_column_maps must return.
WITH resolved AS (
    SELECT e.export_id, m.sheet, m.db_name, arg_max(h.header, m.map_id) AS source_header, min(m.map_id) AS declared_at
    FROM exports e JOIN maps_in_force m USING (survey)
    LEFT JOIN export_headers h ON h.export_id = e.export_id AND h.sheet = m.sheet AND h.header = m.source_header
    GROUP BY ALL
)
SELECT export_id, sheet, db_name, source_header,
       row_number() OVER (PARTITION BY export_id, sheet ORDER BY declared_at)::INTEGER AS conform_position,
       if(source_header IS NULL, NULL,
          row_number() OVER (PARTITION BY export_id, sheet, source_header IS NULL ORDER BY declared_at))::INTEGER
              AS strict_position
FROM resolved
