SELECT * FROM trainer_link
