SELECT response_id, request_key, d.course_reference_number, d._accessed_at,
       CASE WHEN ref IS NOT NULL THEN 'other_course'
            WHEN d.course_reference_number <> '' THEN 'unknown_course' ELSE 'blank' END AS filed_under
FROM course_document d LEFT JOIN a_course ON ref = d.course_reference_number
WHERE d.course_reference_number IS DISTINCT FROM request_key
