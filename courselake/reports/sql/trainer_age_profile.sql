WITH ages AS (
    SELECT trainer_uuid, 2025 - encoded_birth_year(trainer_id_number) AS age,
           CASE WHEN age BETWEEN 0 AND 29 THEN 'under 30' WHEN age BETWEEN 30 AND 39 THEN '30 to 39'
                WHEN age BETWEEN 40 AND 49 THEN '40 to 49'
                WHEN age >= 50 OR born_before_1968(trainer_id_number) THEN '50 and over' ELSE 'unknown' END AS age_band
    FROM (SELECT DISTINCT ON (trainer_uuid) * FROM trainers ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
)
SELECT area_of_training_id, age_band, count(DISTINCT trainer_uuid) AS count_trainers,
       count_trainers / sum(count_trainers) OVER (PARTITION BY area_of_training_id) AS area_share
FROM teaches_course JOIN area_of USING (ref) JOIN ages USING (trainer_uuid)
WHERE area_of_training_id <> ''
GROUP BY 1, 2
