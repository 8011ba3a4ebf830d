SELECT course_reference_number, nullif(COLUMNS('^qualification'), '') FROM current_course_details
