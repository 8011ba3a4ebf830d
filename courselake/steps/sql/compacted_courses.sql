SELECT * FROM current_courses
