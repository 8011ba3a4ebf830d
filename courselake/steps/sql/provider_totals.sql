SELECT training_partner_uen, training_partner_name, count(DISTINCT ref) AS count_courses,
       sum(attendees)::BIGINT AS count_attendees, sum(respondents)::BIGINT AS count_quality_respondents
FROM typed_course_row LEFT JOIN typed_detail_row USING (ref)
GROUP BY 1, 2
