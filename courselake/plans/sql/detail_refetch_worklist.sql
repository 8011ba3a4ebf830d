SELECT *, if(detailed_at IS NULL, 'missing', 'outdated') AS reason,
       row_number() OVER (ORDER BY course_reference_number) AS fetch_order, (fetch_order - 1) // 100 AS batch_id
FROM (SELECT course_reference_number, max(_accessed_at) AS listed_at FROM courses GROUP BY 1)
LEFT JOIN (SELECT course_reference_number, max(_accessed_at) AS detailed_at FROM course_details GROUP BY 1)
    USING (course_reference_number)
WHERE course_reference_number <> '' AND (detailed_at IS NULL OR detailed_at < listed_at)
