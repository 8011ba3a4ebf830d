SELECT trainer_uuid, trainer_id_number, trainer_id_type_code, trainer_name, emails, training_partners,
       count_training_partners, practice_areas, experiences, main_area[1] AS primary_area_of_training_id,
       main_area[2] AS primary_area_of_training_text, count_areas_of_training, areas_of_training,
       count_courses, count_course_runs, list_sort(list_distinct(refs)) AS course_reference_numbers,
       year_of_birth::VARCHAR AS year_of_birth, age
FROM trainer_identity NATURAL JOIN trainer_stated NATURAL JOIN trainer_partnered NATURAL JOIN trainer_specialised
NATURAL JOIN (SELECT trainer_uuid, list(course_reference_number) AS refs FROM trainer_link GROUP BY 1)
