SELECT DISTINCT ON (course_run_id) course_run_id, r.course_reference_number, opens_on AS registration_start_date,
       s._accessed_at AS fee_seen_at, as_number(s.course_fees) AS fee_at_opening, c.fee AS current_fee
FROM a_run r
LEFT JOIN a_course c ON c.ref = r.ref
LEFT JOIN snapshot_courses s ON s.course_reference_number = c.ref AND utc_day(s._accessed_at) <= opens_on
WHERE opens_on IS NOT NULL
ORDER BY s._accessed_at DESC
