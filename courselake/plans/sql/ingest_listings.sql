WITH all_courses AS (
    SELECT * FROM courses
    UNION ALL
    SELECT * EXCLUDE (response_id, group_index, _accessed_at) FROM parsed_courses JOIN loaded_page USING (response_id)
), area_keys AS (
    SELECT course_reference_number AS ref, area_of_training_id FROM training_areas
    UNION SELECT course_reference_number, area_of_training_id
    FROM parsed_training_areas JOIN loaded_page USING (response_id)
), language_keys AS (
    SELECT course_reference_number AS ref, language_of_instruction FROM course_languages
    UNION SELECT course_reference_number, language_of_instruction
    FROM parsed_course_languages JOIN loaded_page USING (response_id)
), tag_keys AS (
    SELECT course_reference_number AS ref, tag_source, initiatives_tag FROM initiative_tags
    UNION SELECT course_reference_number, tag_source, initiatives_tag
    FROM parsed_initiative_tags JOIN loaded_page USING (response_id)
)
SELECT *,
       (SELECT count(*) FROM area_keys WHERE ref = course_reference_number) AS count_areas,
       (SELECT count(*) FROM language_keys WHERE ref = course_reference_number) AS count_languages,
       (SELECT count(*) FROM tag_keys WHERE ref = course_reference_number) AS count_tags
FROM (SELECT DISTINCT ON (course_reference_number) *
      FROM all_courses ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST)
