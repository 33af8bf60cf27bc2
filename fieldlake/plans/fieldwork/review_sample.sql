-- The rows that review.review_sample must return.
WITH firsts AS (
    SELECT row_id, round_name, coalesce(enum_id, '(blank)') AS enum_id, root AS root_uuid
    FROM exported_households WHERE is_latest AND root IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY export_id, root)
)
SELECT *, count(*) OVER (PARTITION BY round_name, enum_id) AS stratum_size,
       row_number() OVER (PARTITION BY round_name, enum_id ORDER BY sha256(root_uuid)) AS draw_no
FROM firsts QUALIFY draw_no <= ceil(stratum_size / 10)
