SELECT course_reference_number AS request_key, row_number() OVER (ORDER BY request_key) AS fetch_order,
       (fetch_order - 1) // 100 AS batch_id
FROM current_courses WHERE request_key IS NOT NULL
