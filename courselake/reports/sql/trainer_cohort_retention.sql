WITH worked AS (
    SELECT trainer_uuid, starts_on,
           date_trunc('quarter', min(starts_on) OVER (PARTITION BY trainer_uuid))::DATE AS cohort_start
    FROM teaches_run JOIN a_run USING (course_run_id) WHERE starts_on IS NOT NULL
)
SELECT cohort_start, date_diff('quarter', cohort_start, starts_on)::INT AS quarters_since,
       count(DISTINCT trainer_uuid) AS count_trainers, cohort_size, count_trainers / cohort_size AS retention_rate
FROM worked
JOIN (SELECT cohort_start, count(DISTINCT trainer_uuid) AS cohort_size FROM worked GROUP BY 1) USING (cohort_start)
GROUP BY 1, 2, 4
