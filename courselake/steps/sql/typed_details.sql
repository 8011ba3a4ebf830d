SELECT course_reference_number, course_objective, course_content, entry_requirement,
       hours AS training_duration_hours, attendees AS count_attendees, nullif(COLUMNS('^qualification'), '')
FROM typed_detail_row
