SELECT DISTINCT ON (ref) ref AS course_reference_number, fee AS course_fees_sgd,
       count(*) OVER (PARTITION BY ref) AS count_bookable_runs, course_run_id, starts_on AS course_run_start_date,
       closes_on AS registration_end_date, course_run_training_mode, latitude, longitude
FROM a_run JOIN a_course USING (ref) LEFT JOIN position_of ON postal_code = address_postal_code
WHERE DATE '2025-06-30' BETWEEN opens_on AND closes_on AND starts_on >= DATE '2025-06-30'
ORDER BY starts_on, course_run_id
