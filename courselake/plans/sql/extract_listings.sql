WITH answers AS (
    SELECT DISTINCT ON (crawl_id, page_offset) crawl_id, page_offset, response_id, _accessed_at,
           len(result_groups) > 0 AS has_groups
    FROM judged_page ORDER BY _accessed_at DESC, response_id DESC
), requests AS (
    SELECT crawl_id, unnest(generate_series(floor(min(page_offset) / 24)::BIGINT * 24, max(page_offset) + 24, 24))
        AS page_offset
    FROM listing_pages GROUP BY 1
), fetched AS (
    SELECT crawl_id, page_offset, response_id, max(_accessed_at) OVER (PARTITION BY crawl_id) AS loaded_at
    FROM (SELECT * FROM requests LEFT JOIN answers USING (crawl_id, page_offset)
          QUALIFY page_offset <= min(page_offset) FILTER (has_groups IS NOT TRUE) OVER (PARTITION BY crawl_id))
), listed AS (
    SELECT crawl_id, course_reference_number AS listed_ref, min(page_offset) AS first_offset, count(*) AS count_groups,
           loaded_at
    FROM parsed_courses JOIN fetched USING (response_id) GROUP BY ALL
), newest_courses AS (
    SELECT DISTINCT ON (course_reference_number) *
    FROM (FROM courses
          UNION ALL
          SELECT * EXCLUDE (response_id, group_index, _accessed_at, crawl_id, page_offset)
          FROM parsed_courses JOIN fetched USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), area_keys AS (
    SELECT DISTINCT course_reference_number AS ref, area_of_training_id
    FROM (FROM training_areas UNION ALL BY NAME FROM parsed_training_areas JOIN fetched USING (response_id))
), language_keys AS (
    SELECT DISTINCT course_reference_number AS ref, language_of_instruction
    FROM (FROM course_languages UNION ALL BY NAME FROM parsed_course_languages JOIN fetched USING (response_id))
), tag_keys AS (
    SELECT DISTINCT course_reference_number AS ref, tag_source, initiatives_tag
    FROM (FROM initiative_tags UNION ALL BY NAME FROM parsed_initiative_tags JOIN fetched USING (response_id))
)
SELECT crawl_id, listed_ref AS course_reference_number, first_offset, count_groups, loaded_at,
       _accessed_at AS listed_at, course_title, course_fees,
       (SELECT count(*) FROM area_keys WHERE ref = listed_ref) AS count_areas,
       (SELECT count(*) FROM language_keys WHERE ref = listed_ref) AS count_languages,
       (SELECT count(*) FROM tag_keys WHERE ref = listed_ref) AS count_tags
FROM listed LEFT JOIN newest_courses ON newest_courses.course_reference_number = listed_ref
