WITH row_source AS (
    SELECT response_id FROM (
        SELECT DISTINCT ON (course_reference_number) *
        FROM (SELECT * EXCLUDE (response_id, request_key), response_id FROM parsed_course_details)
        ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
    UNION ALL
    SELECT response_id FROM (
        SELECT DISTINCT ON (course_reference_number, mode_of_training_description) *
        FROM (SELECT * EXCLUDE (response_id, mode_index), response_id FROM parsed_mode_of_trainings)
        ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
    UNION ALL
    SELECT response_id FROM (
        SELECT DISTINCT ON (course_reference_number, job_role) *
        FROM (SELECT * EXCLUDE (response_id, role_index), response_id FROM parsed_job_roles)
        ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
    UNION ALL
    SELECT response_id FROM (
        SELECT DISTINCT ON (course_run_id) *
        FROM (SELECT * EXCLUDE (response_id, run_index), response_id FROM parsed_course_runs)
        ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
    UNION ALL
    SELECT response_id FROM (
        SELECT DISTINCT ON (course_run_id, trainer_id_number, trainer_uuid) *
        FROM (SELECT * EXCLUDE (response_id, run_index, link_index), response_id FROM parsed_trainers)
        ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
), traced AS (
    SELECT *, (SELECT count(*) FROM row_source WHERE row_source.response_id = judged.response_id) AS count_current_rows
    FROM judged_response AS judged WHERE endpoint = 'detail'
)
SELECT response_id, request_key, _accessed_at,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN count_current_rows > 0 THEN 'kept' ELSE 'superseded' END AS outcome,
       count_current_rows
FROM traced
