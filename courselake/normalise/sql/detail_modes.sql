SELECT * FROM parsed_mode_of_trainings
