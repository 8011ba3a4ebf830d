SELECT * FROM parsed_course_details
