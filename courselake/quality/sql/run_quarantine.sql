SELECT course_run_id, course_reference_number,
       list_sort(list_distinct([
           if(ifnull(course_run_id, '') = '', 'blank_run_id', NULL),
           if(NOT EXISTS (FROM a_course WHERE a_course.ref = r.ref), 'unknown_course', NULL),
           if(list_count([starts_on, ends_on, opens_on, closes_on]) < 4, 'unreadable_date', NULL),
           if(ends_on < starts_on, 'ends_before_start', NULL),
           if(closes_on < opens_on, 'registration_reversed', NULL),
           if(closes_on > ends_on, 'registration_after_end', NULL)
       ])) AS reasons
FROM typed_run_row r
WHERE NOT ifnull(course_run_id <> '' AND ref IN (SELECT ref FROM a_course)
                 AND starts_on <= ends_on AND opens_on <= closes_on AND closes_on <= ends_on, false)
