SELECT training_partner_uen, training_partner_name,
       min(created_on) AS earliest_course_created_date, max(created_on) AS latest_course_created_date
FROM typed_course_row GROUP BY 1, 2
