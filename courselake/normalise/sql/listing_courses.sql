SELECT * FROM parsed_courses
