WITH assigned AS (
    SELECT trainer_uuid, course_run_id, starts_on, ends_on,
           starts_on - max(ends_on) OVER (PARTITION BY trainer_uuid ORDER BY starts_on, course_run_id
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS free_days
    FROM teaches_run JOIN a_run USING (course_run_id) WHERE starts_on <= ends_on
), spells AS (
    SELECT trainer_uuid, count(*) AS runs, min(starts_on) AS began, max(ends_on) AS ended,
           max(free_days) FILTER (free_days > 0) AS pause
    FROM (SELECT *, count(*) FILTER (free_days > 0) OVER (PARTITION BY trainer_uuid ORDER BY starts_on) AS spell
          FROM assigned)
    GROUP BY trainer_uuid, spell
)
SELECT trainer_uuid, sum(runs)::BIGINT AS count_course_runs, count(*) AS count_spells,
       sum(ended - began + 1)::BIGINT AS engaged_days, min(began) AS first_date, max(ended) AS last_date,
       max(ended - began + 1) AS longest_spell_days, max(pause) AS longest_break_days
FROM spells
GROUP BY 1
