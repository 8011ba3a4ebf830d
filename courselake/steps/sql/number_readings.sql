SELECT course_reference_number, quality_count_respondents, quality_rating_out_of_5, course_fees,
       respondents AS quality_count_respondents_read, rating AS quality_rating_out_of_5_read, fee AS course_fees_read
FROM typed_course_row
