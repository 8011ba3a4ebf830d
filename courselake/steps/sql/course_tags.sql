SELECT course_reference_number, initiatives_tag FROM initiative_tags GROUP BY 1, 2, tag_source
