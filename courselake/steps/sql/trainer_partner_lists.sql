SELECT * FROM trainer_partnered
