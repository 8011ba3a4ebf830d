SELECT request_key, if(response_id IS NULL, 404, status) AS status, length(body) AS body_length,
       response_id IS NOT NULL AND reason IS NULL AS accepted
FROM (SELECT DISTINCT course_reference_number AS request_key FROM courses WHERE request_key IS NOT NULL)
LEFT JOIN (SELECT DISTINCT ON (request_key) * FROM judged_response WHERE endpoint = 'detail'
           ORDER BY _accessed_at DESC, response_id DESC) USING (request_key)
