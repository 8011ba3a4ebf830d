SELECT course_reference_number, training_partner_uen, training_partner_name
FROM current_courses WHERE training_partner_uen || training_partner_name IS NOT NULL
GROUP BY 1, 2, 3
