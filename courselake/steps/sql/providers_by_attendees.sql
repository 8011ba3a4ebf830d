SELECT training_partner_uen, training_partner_name, sum(attendees)::BIGINT AS count_attendees
FROM typed_course_row LEFT JOIN typed_detail_row USING (ref)
GROUP BY 1, 2
