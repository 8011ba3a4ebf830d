SELECT * FROM mode_of_trainings
UNION ALL
SELECT course_reference_number, mode_of_training_description, TIMESTAMPTZ '2025-06-30 00:00:00+00'
FROM parsed_mode_of_trainings
