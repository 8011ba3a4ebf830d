SELECT *, row_count > 0 AS passed FROM (VALUES
    ('landing', 'listing_pages', (SELECT count(*) FROM listing_pages)),
    ('landing', 'detail_responses', (SELECT count(*) FROM detail_responses)),
    ('raw', 'courses', (SELECT count(*) FROM courses)),
    ('raw', 'training_areas', (SELECT count(*) FROM training_areas)),
    ('raw', 'course_languages', (SELECT count(*) FROM course_languages)),
    ('raw', 'initiative_tags', (SELECT count(*) FROM initiative_tags)),
    ('raw', 'course_details', (SELECT count(*) FROM course_details)),
    ('raw', 'job_roles', (SELECT count(*) FROM job_roles)),
    ('raw', 'mode_of_trainings', (SELECT count(*) FROM mode_of_trainings)),
    ('raw', 'course_runs', (SELECT count(*) FROM course_runs)),
    ('raw', 'trainers', (SELECT count(*) FROM trainers)),
    ('lookup', 'addresses', (SELECT count(*) FROM addresses))
) AS counts (layer, table_name, row_count)
