SELECT address.*, count_courses, count_course_runs FROM used_venue
