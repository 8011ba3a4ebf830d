SELECT course_reference_number, course_run_id FROM current_course_runs
