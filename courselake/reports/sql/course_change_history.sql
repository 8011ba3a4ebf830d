WITH seen AS (
    SELECT course_reference_number, _accessed_at,
           struct_pack(course_title, course_fees_sgd := as_number(course_fees),
                       training_partner_uen, training_partner_name) AS tracked
    FROM snapshot_courses WHERE course_reference_number <> ''
), starts AS (
    SELECT * FROM seen
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY course_reference_number ORDER BY _accessed_at)
), versions AS (
    SELECT course_reference_number, row_number() OVER timeline AS version_number, tracked.*,
           _accessed_at AS valid_from, lead(_accessed_at) OVER timeline AS valid_to
    FROM starts
    WINDOW timeline AS (PARTITION BY course_reference_number ORDER BY _accessed_at)
)
SELECT versions.*, count(*) AS count_snapshots
FROM versions JOIN seen USING (course_reference_number)
WHERE _accessed_at >= valid_from AND ifnull(_accessed_at < valid_to, true)
GROUP BY ALL
