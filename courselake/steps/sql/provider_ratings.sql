SELECT training_partner_uen, training_partner_name,
       sum(respondents * rating) / nullif(sum(respondents), 0) AS average_rating_out_of_5
FROM typed_course_row GROUP BY 1, 2
