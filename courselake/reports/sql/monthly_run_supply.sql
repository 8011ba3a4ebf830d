WITH monthly AS (
    SELECT area_of_training_id, date_trunc('month', starts_on)::DATE AS month_start, count(*) AS count_course_runs,
           sum(greatest(seats, 0))::BIGINT AS count_seats, count(DISTINCT nullif(uen, '')) AS count_providers
    FROM a_run LEFT JOIN area_of USING (ref) LEFT JOIN a_course USING (ref)
    WHERE starts_on IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*,
       sum(if(date_diff('month', o.month_start, m.month_start) = 12, o.count_course_runs, 0))::BIGINT
           AS runs_year_before,
       m.count_course_runs / nullif(runs_year_before, 0) - 1 AS growth_rate,
       sum(if(date_diff('month', o.month_start, m.month_start) IN (0, 1, 2), o.count_course_runs, 0))::BIGINT
           AS runs_last_3_months
FROM monthly m JOIN monthly o ON m.area_of_training_id IS NOT DISTINCT FROM o.area_of_training_id
GROUP BY 1, 2, 3, 4, 5
