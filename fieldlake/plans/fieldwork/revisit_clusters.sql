-- The rows that revisits.revisit_clusters must return.
WITH RECURSIVE holders AS (
    SELECT * FROM (SELECT row_id, export_id, unnest(['code', 'phone']) AS kind,
               unnest([unique_code, phone_no]) AS shared
                   FROM exported_households WHERE is_latest)
    WHERE regexp_matches(shared, '[1-9]')
), links AS (
    SELECT DISTINCT a.row_id AS one, b.row_id AS other FROM holders a JOIN holders b USING (export_id, kind, shared)
), reached(row_id, member) AS (
    SELECT one, other FROM links
    UNION SELECT r.row_id, l.other FROM reached r JOIN links l ON l.one = r.member
)
SELECT r.row_id, h.export_id, min(r.member) AS cluster_id, count(*) AS cluster_size,
       count(*) FILTER (h.approved) AS approved_rows
FROM reached r JOIN household_rows h ON h.row_id = r.member
GROUP BY r.row_id, h.export_id HAVING cluster_size > 1
