-- The rows that links.mother_code_repairs must return.
SELECT export_id, count(*) AS pregnancy_count,
       count(*) FILTER (structural_code IS NOT NULL AND motherid IS NULL) AS blank_count,
       count(*) FILTER (structural_code <> motherid) AS different_count,
       count(*) FILTER (structural_code IS NULL) AS unlinked_count,
       array_to_string(list_sort(
           list(DISTINCT coalesce(root, 'None') || ' | ' || coalesce(motherid, 'None') || ' -> ' || structural_code)
               FILTER (repaired_code IS DISTINCT FROM motherid))[:5], '; ') AS examples
FROM pregnancy_rows GROUP BY export_id
