SELECT training_partner_uen, training_partner_name, avg(fee) AS average_course_fees_sgd
FROM typed_course_row GROUP BY 1, 2
