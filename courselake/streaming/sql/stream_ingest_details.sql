SELECT DISTINCT ON (course_run_id, trainer_id_number, trainer_uuid) *
FROM (SELECT * EXCLUDE (response_id, run_index, link_index) FROM parsed_trainers)
ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
