SELECT course_reference_number, created_on AS course_created_date,
       as_date(course_nearest_start_date) AS course_nearest_start_date, course_funding_method,
       respondents AS count_quality_respondents, rating AS quality_rating_out_of_5, course_title, course_duration,
       fee AS course_fees_sgd, training_partner_name, training_partner_uen
FROM typed_course_row
