SELECT * FROM current_course_runs
