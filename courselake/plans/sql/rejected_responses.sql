SELECT endpoint, response_id, request_key, status, reason, _accessed_at FROM judged_response WHERE reason IS NOT NULL
