SELECT course_run_id, COLUMNS('_date$'), starts_on AS course_run_start_date_read, ends_on AS course_run_end_date_read,
       opens_on AS registration_start_date_read, closes_on AS registration_end_date_read
FROM typed_run_row
