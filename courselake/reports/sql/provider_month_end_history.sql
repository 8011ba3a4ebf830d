WITH months AS (
    SELECT DISTINCT date_trunc('month', utc_day(_accessed_at))::DATE AS month_start FROM courses
), known AS (
    SELECT DISTINCT ON (month_start, course_reference_number) month_start, training_partner_uen,
           as_number(course_fees) AS fee, as_number(quality_rating_out_of_5) AS rating,
           as_integer(quality_count_respondents) AS respondents
    FROM months JOIN snapshot_courses ON utc_day(_accessed_at) <= last_day(month_start)
    WHERE course_reference_number <> ''
    ORDER BY _accessed_at DESC
)
SELECT month_start, training_partner_uen, count(*) AS count_courses, avg(fee) AS average_course_fees_sgd,
       sum(respondents * rating) / nullif(sum(respondents), 0) AS average_rating_out_of_5
FROM known WHERE training_partner_uen <> ''
GROUP BY 1, 2
