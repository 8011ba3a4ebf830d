SELECT * FROM trainer_stated
