SELECT trainer_uuid, age FROM trainer_identity
