SELECT * FROM current_trainers
