SELECT ref AS course_reference_number, training_partner_uen, training_partner_name, created_on AS course_created_date,
       respondents AS quality_count_respondents, rating AS quality_rating_out_of_5, fee AS course_fees,
       attendees AS count_attendees
FROM typed_course_row LEFT JOIN typed_detail_row USING (ref)
