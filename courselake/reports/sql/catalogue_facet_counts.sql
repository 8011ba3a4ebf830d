WITH facets (facet, ref, facet_value) AS (
    SELECT 'duration', ref, course_duration FROM a_course
    UNION SELECT 'funding', ref, course_funding_method FROM a_course
    UNION SELECT 'area', course_reference_number, area_of_training_id FROM training_areas
    UNION SELECT 'language', course_reference_number, language_of_instruction FROM course_languages
    UNION SELECT 'tag', course_reference_number, initiatives_tag FROM initiative_tags
    UNION SELECT 'mode', course_reference_number, mode_of_training_description FROM mode_of_trainings
)
SELECT facet, facet_value, count(*) AS count_courses, count(DISTINCT nullif(uen, '')) AS count_providers,
       count(*) / (SELECT count(*) FROM a_course) AS course_share
FROM facets JOIN a_course USING (ref)
WHERE facet_value <> ''
GROUP BY 1, 2
