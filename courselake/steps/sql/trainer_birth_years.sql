SELECT trainer_uuid, year_of_birth FROM trainer_identity
