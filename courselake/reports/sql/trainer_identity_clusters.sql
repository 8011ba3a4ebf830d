WITH RECURSIVE clues AS (
    SELECT trainer_uuid, [lower(trainer_id_number)] AS clue FROM person_row WHERE length(trainer_id_number) = 9
    UNION
    SELECT trainer_uuid, [lower(stripped(trainer_email)), lower(stripped(trainer_name))] AS clue
    FROM person_row WHERE clue[1] <> '' AND clue[2] <> ''
), reach (trainer_uuid, other) AS (
    SELECT trainer_uuid, trainer_uuid FROM person_row
    UNION
    SELECT reach.trainer_uuid, b.trainer_uuid
    FROM reach JOIN clues a ON a.trainer_uuid = other JOIN clues b USING (clue)
)
SELECT trainer_uuid, min(other) AS person_uuid, count(DISTINCT other) AS count_uuids FROM reach GROUP BY 1
