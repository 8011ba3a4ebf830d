SELECT DISTINCT ON (course_reference_number) *
FROM (SELECT * FROM courses UNION ALL SELECT * EXCLUDE (response_id, group_index) FROM parsed_courses)
ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
