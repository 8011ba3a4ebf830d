SELECT trainer_uuid, main_area[1] AS primary_area_of_training_id, main_area[2] AS primary_area_of_training_text
FROM trainer_specialised
