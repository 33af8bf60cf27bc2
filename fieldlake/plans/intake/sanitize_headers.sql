-- The rows that headers.sanitize_headers must return.
WITH listed AS (
    SELECT export_id, sheet_no::INTEGER AS sheet_no, generate_subscripts(entry.headers, 1)::INTEGER AS header_no,
           unnest(entry.headers) AS header
    FROM (SELECT export_id, generate_subscripts(sheets, 1) AS sheet_no, unnest(sheets) AS entry FROM exports)
), named AS (
    SELECT *, starts_with(header, 'Unnamed:') AS dropped, if(dropped, NULL, @column(header)) AS bronze_name,
           if(dropped, NULL, replace(header, '.', '_')) AS undotted
    FROM listed WHERE header IS NOT NULL
)
SELECT export_id, sheet_no, header_no, header, dropped, bronze_name,
       EXISTS (SELECT 1 FROM named o WHERE o.export_id = n.export_id AND o.sheet_no = n.sheet_no
               AND o.header_no <> n.header_no AND o.bronze_name = n.bronze_name) AS collides,
       undotted || (SELECT if(count(*) = 0, '', '_' || count(*)) FROM named o
                    WHERE o.export_id = n.export_id AND o.sheet_no = n.sheet_no
                      AND o.header_no < n.header_no AND lower(o.undotted) = lower(n.undotted)) AS silver_name
FROM named n
