WITH listing AS (
    SELECT ref, course_reference_number, created_on AS course_created_date, course_title, fee AS course_fees_sgd,
           course_funding_method, as_date(course_nearest_start_date) AS course_nearest_start_date, course_duration,
           respondents AS count_quality_respondents, rating AS quality_rating_out_of_5,
           training_partner_uen, training_partner_name
    FROM typed_course_row
), described AS (
    SELECT ref, course_objective, course_content, hours AS training_duration_hours, entry_requirement,
           nullif(COLUMNS('^qualification'), ''), attendees AS count_attendees
    FROM typed_detail_row
), sets AS (
    SELECT course_reference_number AS ref, source, list_sort(list_distinct(list(item))) AS items
    FROM (SELECT course_reference_number, 'language' AS source, language_of_instruction AS item FROM course_languages
          UNION ALL SELECT course_reference_number, 'role', job_role FROM job_roles
          UNION ALL SELECT course_reference_number, 'tag', initiatives_tag FROM initiative_tags)
    GROUP BY 1, 2
), spoken AS (SELECT ref, items AS languages_of_instruction FROM sets WHERE source = 'language'
), served AS (SELECT ref, items AS job_roles FROM sets WHERE source = 'role'
), tagged AS (SELECT ref, items AS initiatives_tags FROM sets WHERE source = 'tag'
), listed AS (
    SELECT *
    FROM listing LEFT JOIN described USING (ref) LEFT JOIN area_of USING (ref) LEFT JOIN mode_of USING (ref)
                 LEFT JOIN spoken USING (ref) LEFT JOIN served USING (ref) LEFT JOIN tagged USING (ref)
), stray AS (
    SELECT *
    FROM (SELECT *, ref AS course_reference_number FROM described
          UNION ALL BY NAME FROM area_of UNION ALL BY NAME FROM mode_of
          UNION ALL BY NAME FROM spoken UNION ALL BY NAME FROM served UNION ALL BY NAME FROM tagged)
    ANTI JOIN listing USING (ref)
)
SELECT course_reference_number, course_created_date, course_title, course_objective, course_content, course_fees_sgd,
       course_funding_method, course_nearest_start_date, mode_of_training_description, languages_of_instruction,
       len(languages_of_instruction) AS count_languages, course_duration, training_duration_hours, entry_requirement,
       qualification_attained_id, qualification_attained_name, area_of_training_id, area_of_training_text, job_roles,
       count_attendees, count_quality_respondents, quality_rating_out_of_5, training_partner_uen,
       training_partner_name, initiatives_tags
FROM (FROM listed UNION ALL BY NAME FROM stray)
