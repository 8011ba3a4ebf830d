SELECT course_run_id, ref AS course_reference_number, trainer_uuids,
       ifnull(count_trainers_with_info, 0) AS count_trainers_with_info,
       area_of_training_id, area_of_training_text, training_partner_uen, training_partner_name
FROM typed_run_row LEFT JOIN roster_of USING (course_run_id)
LEFT JOIN area_of USING (ref) LEFT JOIN typed_course_row USING (ref)
