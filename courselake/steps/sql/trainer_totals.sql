SELECT trainer_uuid, trainer_name, count_course_runs, count_courses, count_areas_of_training, count_training_partners
FROM trainer_identity NATURAL JOIN trainer_stated NATURAL JOIN trainer_partnered NATURAL JOIN trainer_specialised
