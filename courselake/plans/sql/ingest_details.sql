WITH wanted AS (
    SELECT DISTINCT response_id FROM detail_responses SEMI JOIN courses ON request_key = course_reference_number
), all_details AS (
    SELECT * FROM course_details
    UNION ALL SELECT * EXCLUDE (response_id, request_key) FROM parsed_course_details JOIN wanted USING (response_id)
), mode_keys AS (
    SELECT course_reference_number AS ref, mode_of_training_description FROM mode_of_trainings
    UNION SELECT course_reference_number, mode_of_training_description
    FROM parsed_mode_of_trainings JOIN wanted USING (response_id)
), role_keys AS (
    SELECT course_reference_number AS ref, job_role FROM job_roles
    UNION SELECT course_reference_number, job_role FROM parsed_job_roles JOIN wanted USING (response_id)
), run_keys AS (
    SELECT DISTINCT ON (course_run_id) course_reference_number AS ref
    FROM (FROM course_runs UNION ALL BY NAME FROM parsed_course_runs JOIN wanted USING (response_id))
    ORDER BY _accessed_at DESC, ref NULLS FIRST
), trainer_keys AS (
    SELECT DISTINCT ON (course_run_id, trainer_id_number, trainer_uuid) course_reference_number AS ref
    FROM (FROM trainers UNION ALL BY NAME FROM parsed_trainers JOIN wanted USING (response_id))
    ORDER BY _accessed_at DESC, ref NULLS FIRST
)
SELECT *,
       (SELECT count(*) FROM mode_keys WHERE ref = course_reference_number) AS count_modes,
       (SELECT count(*) FROM role_keys WHERE ref = course_reference_number) AS count_job_roles,
       (SELECT count(*) FROM run_keys WHERE ref = course_reference_number) AS count_runs,
       (SELECT count(*) FROM trainer_keys WHERE ref = course_reference_number) AS count_trainer_rows
FROM (SELECT DISTINCT ON (course_reference_number) *
      FROM all_details ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
