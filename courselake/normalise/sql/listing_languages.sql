SELECT * FROM parsed_course_languages
