SELECT r.course_run_id, r.course_reference_number, area_of_training_id, area_of_training_text,
       starts_on AS course_run_start_date, ends_on AS course_run_end_date,
       opens_on AS registration_start_date, closes_on AS registration_end_date,
       course_run_training_mode, course_intake_size, address_room_uuid, training_partner_uen, training_partner_name,
       (SELECT list_sort(list(DISTINCT ifnull(trainer_uuid, '')))
        FROM current_trainers t WHERE t.course_run_id = r.course_run_id) AS trainer_uuids,
       (SELECT count(DISTINCT trainer_uuid)
        FROM current_trainers t WHERE t.course_run_id = r.course_run_id) AS count_trainers_with_info,
       starts_on - closes_on AS days_registration_end_2_course_start,
       closes_on - opens_on AS days_registration_start2end
FROM typed_run_row r LEFT JOIN area_of USING (ref) LEFT JOIN typed_course_row USING (ref)
