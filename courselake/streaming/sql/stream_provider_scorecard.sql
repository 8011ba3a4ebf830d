SELECT training_partner_uen, training_partner_name, count(*) AS count_courses,
       sum(respondents)::BIGINT AS count_quality_respondents,
       sum(respondents * rating) / nullif(sum(respondents), 0) AS average_rating_out_of_5,
       avg(fee) AS average_course_fees_sgd
FROM a_course
GROUP BY 1, 2
