WITH worklist AS (
    SELECT course_reference_number AS request_key, (row_number() OVER (ORDER BY request_key) - 1) // 100 AS batch
    FROM current_courses WHERE request_key >= 'CRS-202100000000'
), documents AS (
    SELECT response_id, batch FROM course_document JOIN worklist USING (request_key)
)
SELECT *,
       (SELECT count(*) FROM documents WHERE batch = batch_id) AS count_documents,
       (SELECT count(*) FROM documents NATURAL JOIN parsed_mode_of_trainings WHERE batch = batch_id) AS count_modes,
       (SELECT count(*) FROM documents NATURAL JOIN parsed_job_roles WHERE batch = batch_id) AS count_job_roles,
       (SELECT count(*) FROM documents NATURAL JOIN parsed_course_runs WHERE batch = batch_id) AS count_runs,
       (SELECT count(*) FROM documents NATURAL JOIN parsed_trainers WHERE batch = batch_id) AS count_trainer_rows
FROM (SELECT batch AS batch_id, min(request_key) AS first_key, max(request_key) AS last_key, count(*) AS count_keys
      FROM worklist GROUP BY 1)
