-- The rows that sync.coverage_raw_clean_sync must return.
WITH RECURSIVE candidates AS (
    SELECT export_id, row_number() OVER (ORDER BY export_age) AS turn
    FROM checked_keys k
    WHERE survey = 'coverage'
    GROUP BY export_id, export_age
    HAVING count(DISTINCT sheet) = 4 AND bool_and(EXISTS (
        SELECT 1 FROM household_rows h WHERE h.export_id = k.export_id AND h._uuid = k.uuid AND h._index = k.place))
), clashes AS (
    SELECT a.export_id, list(DISTINCT b.export_id) AS rivals
    FROM household_rows a JOIN household_rows b ON a._uuid = b._uuid AND a._index <> b._index
    GROUP BY a.export_id
), synced(turn, accepted) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT c.turn, if(list_has_any(s.accepted, rivals), s.accepted, list_append(s.accepted, c.export_id))
    FROM synced s JOIN candidates c ON c.turn = s.turn + 1 LEFT JOIN clashes USING (export_id)
)
SELECT _uuid || '_' || _index AS concatenated_id, export_id, _uuid AS household_uuid, left(lga_decoded, 40) AS lga,
       left(household_headname, 60) AS household_name, left(phonenumber, 15) AS enumerator_phone_number,
       @truncated(age_hhead, SMALLINT) AS household_age
FROM decoded_households
WHERE approved AND export_id IN (SELECT unnest(accepted) FROM synced)
QUALIFY row_number() OVER (PARTITION BY concatenated_id ORDER BY export_age DESC, row_id DESC) = 1
