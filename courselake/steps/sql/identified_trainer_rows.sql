SELECT * FROM current_trainers WHERE trainer_uuid <> ''
