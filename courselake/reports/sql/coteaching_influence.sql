WITH RECURSIVE edges AS (
    SELECT a.trainer_uuid AS giver, b.trainer_uuid AS taker,
           count(*) / sum(count(*)) OVER (PARTITION BY a.trainer_uuid) AS part
    FROM teaches_run a JOIN teaches_run b USING (course_run_id)
    WHERE giver <> taker
    GROUP BY 1, 2
), scores (iteration, trainer_uuid, count_colleagues, influence, n) AS (
    SELECT 0, giver, count(*), 1 / count(*) OVER (), count(*) OVER () FROM edges GROUP BY giver
    UNION ALL
    SELECT iteration + 1, taker, count(*), 0.15 / n + 0.85 * sum(influence * part), n
    FROM scores JOIN edges ON giver = trainer_uuid
    WHERE iteration < 20
    GROUP BY iteration, taker, n
)
SELECT trainer_uuid, count_colleagues, influence FROM scores WHERE iteration = 20
