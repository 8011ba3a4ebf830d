SELECT training_partner_uen, training_partner_name, count(DISTINCT ref) AS count_courses,
       sum(attendees)::BIGINT AS count_attendees, sum(respondents)::BIGINT AS count_quality_respondents,
       sum(respondents * rating) / nullif(sum(respondents), 0) AS average_rating_out_of_5,
       avg(fee) AS average_course_fees_sgd,
       min(created_on) AS earliest_course_created_date, max(created_on) AS latest_course_created_date
FROM typed_course_row LEFT JOIN typed_detail_row USING (ref)
GROUP BY 1, 2
