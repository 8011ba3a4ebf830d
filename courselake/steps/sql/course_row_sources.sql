WITH present AS (
    SELECT course_reference_number AS ref, 'listing' AS source FROM courses
    UNION SELECT course_reference_number, 'details' FROM course_details
    UNION SELECT course_reference_number, 'area' FROM training_areas
    UNION SELECT course_reference_number, 'mode' FROM mode_of_trainings
    UNION SELECT course_reference_number, 'languages' FROM course_languages
    UNION SELECT course_reference_number, 'roles' FROM job_roles
    UNION SELECT course_reference_number, 'tags' FROM initiative_tags
)
SELECT ref AS course_reference_number, bool_or(source = 'listing') AS has_listing,
       bool_or(source = 'details') AS has_details, bool_or(source = 'area') AS has_area,
       bool_or(source = 'mode') AS has_mode, bool_or(source = 'languages') AS has_languages,
       bool_or(source = 'roles') AS has_roles, bool_or(source = 'tags') AS has_tags
FROM present LEFT JOIN current_courses ON ref = current_courses.course_reference_number
GROUP BY ref, if(_accessed_at IS NULL, source, '')
