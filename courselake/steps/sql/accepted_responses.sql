SELECT endpoint, response_id, request_key, _accessed_at FROM judged_response WHERE reason IS NULL
