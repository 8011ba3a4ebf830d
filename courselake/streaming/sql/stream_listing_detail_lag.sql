SELECT s.course_reference_number, s._accessed_at AS listed_at, min(d._accessed_at) AS detailed_at,
       (epoch_us(detailed_at) - epoch_us(listed_at)) // 1000000 AS lag_seconds
FROM listed_group s
LEFT JOIN course_document d ON d.request_key = s.course_reference_number
                           AND d._accessed_at BETWEEN s._accessed_at AND s._accessed_at + INTERVAL 72 HOURS
WHERE s.course_reference_number <> ''
GROUP BY 1, 2
