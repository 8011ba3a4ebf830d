WITH course_keys AS (
    SELECT DISTINCT course_reference_number AS ref
    FROM (FROM courses UNION ALL BY NAME FROM parsed_courses JOIN loaded_page USING (response_id))
), area_keys AS (
    SELECT DISTINCT course_reference_number AS ref, area_of_training_id
    FROM (FROM training_areas UNION ALL BY NAME FROM parsed_training_areas JOIN loaded_page USING (response_id))
), language_keys AS (
    SELECT DISTINCT course_reference_number AS ref, language_of_instruction
    FROM (FROM course_languages UNION ALL BY NAME FROM parsed_course_languages JOIN loaded_page USING (response_id))
), tag_keys AS (
    SELECT DISTINCT course_reference_number AS ref, tag_source, initiatives_tag
    FROM (FROM initiative_tags UNION ALL BY NAME FROM parsed_initiative_tags JOIN loaded_page USING (response_id))
), wanted AS (
    SELECT DISTINCT response_id FROM detail_responses JOIN course_keys ON request_key = ref
), detail_keys AS (
    SELECT DISTINCT course_reference_number AS ref
    FROM (FROM course_details UNION ALL BY NAME FROM parsed_course_details JOIN wanted USING (response_id))
), role_keys AS (
    SELECT DISTINCT course_reference_number AS ref, job_role
    FROM (FROM job_roles UNION ALL BY NAME FROM parsed_job_roles JOIN wanted USING (response_id))
), mode_keys AS (
    SELECT DISTINCT course_reference_number AS ref, mode_of_training_description
    FROM (FROM mode_of_trainings UNION ALL BY NAME FROM parsed_mode_of_trainings JOIN wanted USING (response_id))
), newest_runs AS (
    SELECT DISTINCT ON (course_run_id) *
    FROM (FROM course_runs UNION ALL BY NAME FROM parsed_course_runs JOIN wanted USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), trainer_keys AS (
    SELECT DISTINCT course_run_id, trainer_id_number, trainer_uuid
    FROM (FROM trainers UNION ALL BY NAME FROM parsed_trainers JOIN wanted USING (response_id))
), strays AS (
    SELECT ref
    FROM (SELECT ref FROM detail_keys UNION ALL SELECT DISTINCT ref FROM area_keys
          UNION ALL SELECT DISTINCT ref FROM language_keys UNION ALL SELECT DISTINCT ref FROM tag_keys
          UNION ALL SELECT DISTINCT ref FROM role_keys UNION ALL SELECT DISTINCT ref FROM mode_keys)
    ANTI JOIN course_keys USING (ref)
), provider_keys AS (
    SELECT DISTINCT training_partner_uen, training_partner_name
    FROM (SELECT DISTINCT ON (course_reference_number) *
          FROM (FROM courses UNION ALL SELECT * EXCLUDE (response_id, group_index, _accessed_at)
                                       FROM parsed_courses JOIN loaded_page USING (response_id))
          ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
), venue_keys AS (
    SELECT DISTINCT COLUMNS('^address_') FROM newest_runs WHERE COLUMNS('^address_') IS NOT NULL
)
SELECT * FROM (VALUES
    ('raw', 'courses', (SELECT count(*) FROM course_keys)),
    ('raw', 'training_areas', (SELECT count(*) FROM area_keys)),
    ('raw', 'course_languages', (SELECT count(*) FROM language_keys)),
    ('raw', 'initiative_tags', (SELECT count(*) FROM tag_keys)),
    ('raw', 'course_details', (SELECT count(*) FROM detail_keys)),
    ('raw', 'job_roles', (SELECT count(*) FROM role_keys)),
    ('raw', 'mode_of_trainings', (SELECT count(*) FROM mode_keys)),
    ('raw', 'course_runs', (SELECT count(*) FROM newest_runs)),
    ('raw', 'trainers', (SELECT count(*) FROM trainer_keys)),
    ('model', 'courses', (SELECT count(*) FROM course_keys) + (SELECT count(*) FROM strays)),
    ('model', 'course_runs', (SELECT count(*) FROM newest_runs)),
    ('model', 'training_providers', (SELECT count(*) FROM provider_keys)),
    ('model', 'training_locations',
        (SELECT count(*) FROM venue_keys LEFT JOIN addresses ON postal_code = address_postal_code)),
    ('model', 'trainers', (SELECT count(DISTINCT nullif(trainer_uuid, '')) FROM trainer_keys))
) AS counts (layer, table_name, row_count)
