WITH children (parent, table_name, course_reference_number, child_value, seen_at) AS (
    SELECT 1, 'training_areas', course_reference_number, area_of_training_id, _accessed_at FROM training_areas
    UNION ALL
    SELECT 1, 'course_languages', course_reference_number, language_of_instruction, _accessed_at FROM course_languages
    UNION ALL
    SELECT 1, 'initiative_tags', course_reference_number, initiatives_tag, _accessed_at FROM initiative_tags
    UNION ALL SELECT 2, 'job_roles', * FROM job_roles
    UNION ALL SELECT 2, 'mode_of_trainings', * FROM mode_of_trainings
), parents AS (
    SELECT 1 AS parent, course_reference_number, _accessed_at FROM current_courses
    UNION ALL SELECT 2, course_reference_number, _accessed_at FROM current_course_details
)
SELECT table_name, course_reference_number, child_value,
       max(seen_at) AS last_seen_at, max(_accessed_at) AS parent_seen_at
FROM children JOIN parents USING (parent, course_reference_number)
WHERE course_reference_number <> ''
GROUP BY 1, 2, 3
HAVING last_seen_at < parent_seen_at
