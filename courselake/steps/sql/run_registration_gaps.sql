SELECT course_run_id, starts_on - closes_on AS days_registration_end_2_course_start,
       closes_on - opens_on AS days_registration_start2end
FROM typed_run_row
