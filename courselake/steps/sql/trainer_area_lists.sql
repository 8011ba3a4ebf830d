SELECT trainer_uuid, areas_of_training, count_areas_of_training FROM trainer_specialised
