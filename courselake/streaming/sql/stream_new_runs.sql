SELECT course_run_id, r._accessed_at AS first_seen_at, r.course_reference_number,
       as_date(r.course_run_start_date) AS course_run_start_date, training_partner_uen, latitude, longitude
FROM (SELECT DISTINCT ON (course_run_id) * FROM (SELECT * EXCLUDE (response_id, run_index) FROM parsed_course_runs)
      ORDER BY _accessed_at, COLUMNS(*) NULLS FIRST) r
ANTI JOIN course_runs USING (course_run_id)
LEFT JOIN a_course ON ref = r.course_reference_number
LEFT JOIN position_of ON postal_code = r.address_postal_code
WHERE course_run_id <> ''
