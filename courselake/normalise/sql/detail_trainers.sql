SELECT * FROM parsed_trainers
