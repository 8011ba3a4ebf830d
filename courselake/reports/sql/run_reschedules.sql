SELECT course_run_id, _accessed_at AS changed_at, course_reference_number,
       lag(starts_on) OVER timeline AS old_start_date, starts_on AS new_start_date,
       new_start_date - old_start_date AS days_moved,
       venue IS DISTINCT FROM lag(venue, 1, venue) OVER timeline AS venue_changed
FROM (SELECT *, as_date(course_run_start_date) AS starts_on, [*COLUMNS('^address_')] AS venue FROM snapshot_course_runs)
WHERE course_run_id <> ''
WINDOW timeline AS (PARTITION BY course_run_id ORDER BY _accessed_at)
QUALIFY days_moved <> 0 OR venue_changed
