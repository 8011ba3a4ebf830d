SELECT * RENAME (ref AS course_reference_number) FROM area_of
