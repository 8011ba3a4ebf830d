WITH names AS (
    SELECT training_partner_uen, training_partner_name,
           count(DISTINCT course_reference_number) AS count_courses, max(_accessed_at) AS last_seen_at,
           regexp_replace(lower(stripped(training_partner_name)), '[\pZ\t-\r\x85]+', ' ', 'g') AS folded
    FROM courses WHERE course_reference_number <> '' AND training_partner_uen <> '' AND training_partner_name <> ''
    GROUP BY 1, 2
)
SELECT training_partner_uen, training_partner_name, first(training_partner_name) OVER ballot AS canonical_name,
       CASE WHEN row_number() OVER ballot = 1 THEN 'canonical'
            WHEN folded = first(folded) OVER ballot THEN 'spelling' ELSE 'other_name' END AS variant_kind,
       count_courses, last_seen_at
FROM names
LEFT JOIN (SELECT training_partner_uen, training_partner_name, count(*) AS votes FROM a_course GROUP BY 1, 2)
    USING (training_partner_uen, training_partner_name)
WINDOW ballot AS (PARTITION BY training_partner_uen ORDER BY ifnull(votes, 0) DESC, training_partner_name)
