WITH assigned AS (
    SELECT trainer_uuid, course_run_id, starts_on, ends_on
    FROM teaches_run JOIN a_run USING (course_run_id) WHERE starts_on <= ends_on
)
SELECT trainer_uuid, a.course_run_id, a.starts_on AS course_run_start_date, a.ends_on AS course_run_end_date,
       count(*) AS count_overlapping_runs
FROM assigned a JOIN assigned b USING (trainer_uuid)
WHERE a.course_run_id <> b.course_run_id AND a.starts_on <= b.ends_on AND b.starts_on <= a.ends_on
GROUP BY 1, 2, 3, 4
