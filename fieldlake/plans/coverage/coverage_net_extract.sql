-- The rows that partner_maps.coverage_net_extract must return.
WITH lines AS (
    SELECT line_id, @clean(source_header) AS wanted, @clean(partner_name) AS name FROM partner_maps
    WHERE sheet = 'nets' AND wanted IS NOT NULL AND name IS NOT NULL
), offered AS (
    SELECT export_id, header AS wanted, if(sheet = 'nets', 1, 2) AS preference, sheet, header
    FROM export_headers WHERE sheet IN ('nets', 'households')
    UNION ALL
    SELECT export_id, header || '_main', 3, 'households', header
    FROM export_headers WHERE sheet IN ('nets', 'households') GROUP BY ALL HAVING count(DISTINCT sheet) = 2
), resolved AS (
    SELECT export_id, name, sheet, @column(header) AS column_name,
           (SELECT min(line_id) FROM lines first WHERE first.name = l.name) AS declared_at
    FROM lines l JOIN offered USING (wanted)
    QUALIFY row_number() OVER (PARTITION BY export_id, name ORDER BY line_id DESC, preference) = 1
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY declared_at)::INTEGER AS column_position FROM resolved
)
SELECT n.row_id AS net_row_id, h.row_id AS household_row_id, p.name AS partner_name, n.export_id, p.column_position,
       CASE p.sheet || '.' || p.column_name
           WHEN 'households.states' THEN h.state_decoded WHEN 'households.lgas' THEN h.lga_decoded
           WHEN 'households.wards' THEN h.ward_decoded WHEN 'households.community_name' THEN h.community_decoded
           ELSE c.cell_value END AS cell_value
FROM net_rows n
JOIN decoded_households h ON h.export_id = n.export_id AND h._uuid = n._submission__uuid
JOIN placed p ON p.export_id = n.export_id
LEFT JOIN filled_cells c
    ON c.sheet = p.sheet AND c.column_name = p.column_name AND c.row_id = if(p.sheet = 'nets', n.row_id, h.row_id)
WHERE n.approved AND h.approved
