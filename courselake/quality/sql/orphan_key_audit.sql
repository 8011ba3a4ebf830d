WITH links (child_table, parent_table, link_values) AS (VALUES
    ('training_areas', 'courses', (SELECT list(course_reference_number) FROM current_training_areas)),
    ('course_languages', 'courses', (SELECT list(course_reference_number) FROM current_course_languages)),
    ('initiative_tags', 'courses', (SELECT list(course_reference_number) FROM current_initiative_tags)),
    ('course_details', 'courses', (SELECT list(course_reference_number) FROM current_course_details)),
    ('job_roles', 'courses', (SELECT list(course_reference_number) FROM current_job_roles)),
    ('mode_of_trainings', 'courses', (SELECT list(course_reference_number) FROM current_mode_of_trainings)),
    ('course_runs', 'courses', (SELECT list(course_reference_number) FROM current_course_runs)),
    ('trainers', 'courses', (SELECT list(course_reference_number) FROM current_trainers)),
    ('trainers', 'course_runs', (SELECT list(course_run_id) FROM current_trainers))
), child_rows AS (
    SELECT child_table, parent_table, unnest(link_values) AS link, 1 AS present FROM links
), parent_keys AS (
    SELECT 'courses' AS parent_table, course_reference_number AS link, true AS known FROM courses
    UNION SELECT 'course_runs', course_run_id, true FROM course_runs
)
SELECT child_table, parent_table, count(present) AS count_rows,
       count(present) FILTER (ifnull(link, '') = '') AS count_blank_keys,
       count(link) FILTER (link <> '' AND known IS NULL) AS count_orphan_rows,
       count(DISTINCT link) FILTER (link <> '' AND known IS NULL) AS count_orphan_keys
FROM (SELECT child_table, parent_table FROM links)
LEFT JOIN child_rows USING (child_table, parent_table) LEFT JOIN parent_keys USING (parent_table, link)
GROUP BY 1, 2
