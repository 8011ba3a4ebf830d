SELECT trainer_uuid, course_reference_number, course_run_id, i.trainer_id_number, i.trainer_id_type_code, i.trainer_name
FROM current_trainers JOIN trainer_identity i USING (trainer_uuid)
