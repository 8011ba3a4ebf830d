SELECT * FROM parsed_course_runs
