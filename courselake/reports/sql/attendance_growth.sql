WITH readings AS (
    SELECT course_reference_number AS ref, _accessed_at, max(as_integer(count_attendees)) AS reading
    FROM course_details WHERE ref <> '' GROUP BY 1, 2 HAVING reading IS NOT NULL
), steps AS (
    SELECT *, reading - lag(reading) OVER (PARTITION BY ref ORDER BY _accessed_at) AS step FROM readings
)
SELECT area_of_training_id, date_trunc('month', utc_day(_accessed_at))::DATE AS month_start,
       count(DISTINCT ref) AS count_courses, sum(greatest(step, 0))::BIGINT AS attendees_added,
       count(*) FILTER (step < 0) AS count_drops
FROM steps LEFT JOIN area_of USING (ref)
WHERE step IS NOT NULL
GROUP BY 1, 2
