SELECT * FROM parsed_training_areas
