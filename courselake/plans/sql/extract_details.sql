WITH wanted AS (
    SELECT request_key AS asked, (row_number() OVER (ORDER BY request_key) - 1) // 100 AS batch_id, response_id,
           if(response_id IS NULL, 404, status) AS status, _accessed_at AS fetched_at,
           response_id IS NOT NULL AND reason IS NULL AS accepted
    FROM (SELECT DISTINCT course_reference_number AS request_key FROM courses WHERE request_key IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT ON (request_key) * FROM judged_response WHERE endpoint = 'detail'
               ORDER BY _accessed_at DESC, response_id DESC) USING (request_key)
), all_details AS (
    SELECT course_reference_number AS ref, _accessed_at FROM course_details
    UNION ALL SELECT course_reference_number, _accessed_at FROM parsed_course_details JOIN wanted USING (response_id)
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
SELECT asked AS request_key, batch_id, status, fetched_at, accepted,
       (SELECT max(_accessed_at) FROM all_details WHERE ref = asked) AS detailed_at,
       (SELECT count(*) FROM mode_keys WHERE ref = asked) AS count_modes,
       (SELECT count(*) FROM role_keys WHERE ref = asked) AS count_job_roles,
       (SELECT count(*) FROM run_keys WHERE ref = asked) AS count_runs,
       (SELECT count(*) FROM trainer_keys WHERE ref = asked) AS count_trainer_rows
FROM wanted
