SELECT course_reference_number AS request_key FROM current_courses WHERE request_key IS NOT NULL
