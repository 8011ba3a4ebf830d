SELECT 'raw' AS layer, * FROM (VALUES
    ('course_details', (SELECT count(DISTINCT [course_reference_number]) FROM parsed_course_details)),
    ('job_roles', (SELECT count(DISTINCT [course_reference_number, job_role]) FROM parsed_job_roles)),
    ('mode_of_trainings',
        (SELECT count(DISTINCT [course_reference_number, mode_of_training_description]) FROM parsed_mode_of_trainings)),
    ('course_runs', (SELECT count(DISTINCT [course_run_id]) FROM parsed_course_runs)),
    ('trainers', (SELECT count(DISTINCT [course_run_id, trainer_id_number, trainer_uuid]) FROM parsed_trainers))
) AS counts (table_name, row_count)
