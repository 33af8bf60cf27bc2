-- The rows that consistency.declared_count_check must return.
WITH compared(sheet, row_id, column_name, export_id, declared_count, found_count) AS (
    SELECT 'households', row_id, 'mothers_count', export_id, @whole(mothers_count, BIGINT),
           (SELECT count(*) FROM mother_rows r WHERE r.export_id = h.export_id AND r._submission__uuid = h._uuid)
    FROM household_rows h
    UNION ALL SELECT 'households', row_id, 'number_nets', export_id, @whole(number_nets, BIGINT),
           (SELECT count(*) FROM net_rows r WHERE r.export_id = h.export_id AND r._submission__uuid = h._uuid)
    FROM household_rows h
    UNION ALL SELECT 'households', row_id, 'no_eligible_children', export_id, @whole(no_eligible_children, BIGINT),
           (SELECT count(*) FROM treatment_rows r WHERE r.export_id = h.export_id AND r._submission__uuid = h._uuid)
    FROM household_rows h
    UNION ALL SELECT 'mothers', row_id, 'mother_no_u5', export_id, @whole(mother_no_u5, BIGINT),
           (SELECT count(*) FROM child_rows r
            WHERE r.export_id = m.export_id AND r._submission__uuid = m._submission__uuid
                AND r._parent_index = m._index)
    FROM mother_rows m
    UNION ALL SELECT 'mothers', row_id, 'p_count', export_id, @whole(p_count, BIGINT),
           (SELECT count(*) FROM pregnancy_rows r
            WHERE r.export_id = m.export_id AND r._submission__uuid = m._submission__uuid
                AND r._parent_index = m._index)
    FROM mother_rows m
)
SELECT * FROM compared WHERE declared_count <> found_count
