SELECT area_of_training_id,
       row_number() OVER (PARTITION BY area_of_training_id ORDER BY rating DESC, respondents DESC, ref)::INT
           AS area_rank,
       course_reference_number, course_title, training_partner_name,
       rating AS quality_rating_out_of_5, respondents AS count_quality_respondents
FROM a_course JOIN area_of USING (ref)
WHERE area_of_training_id <> '' AND respondents >= 10 AND rating BETWEEN 1 AND 5
QUALIFY area_rank <= 10
