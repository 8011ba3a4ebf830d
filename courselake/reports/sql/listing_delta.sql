WITH landed AS (
    SELECT DISTINCT ON (course_reference_number) *
    FROM (SELECT * EXCLUDE (response_id, group_index) FROM parsed_courses)
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), compared AS (
    SELECT course_reference_number, l._accessed_at AS landed_at, s._accessed_at AS stored_at,
           [name FOR name IN json_keys(to_json(l))
            IF name <> '_accessed_at' AND (to_json(l) ->> name) IS DISTINCT FROM (to_json(s) ->> name)] AS differing
    FROM landed l FULL JOIN current_courses s USING (course_reference_number)
    WHERE course_reference_number <> ''
)
SELECT course_reference_number,
       CASE WHEN stored_at IS NULL THEN 'new' WHEN landed_at IS NULL THEN 'unseen'
            WHEN landed_at <= stored_at THEN 'stale' WHEN len(differing) > 0 THEN 'changed'
            ELSE 'unchanged' END AS change_kind,
       if(change_kind = 'changed', list_sort(differing), []) AS changed_columns, landed_at, stored_at
FROM compared
