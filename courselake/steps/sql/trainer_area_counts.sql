SELECT trainer_uuid, area_of_training_id, area_of_training_text,
       count(course_reference_number) AS count_by_area_of_training
FROM trainer_link GROUP BY 1, 2, 3
