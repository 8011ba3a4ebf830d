SELECT request_key, body
FROM (SELECT DISTINCT ON (request_key) * FROM judged_response WHERE endpoint = 'detail'
      ORDER BY _accessed_at DESC, response_id DESC)
SEMI JOIN courses ON request_key = course_reference_number
WHERE reason IS NULL
