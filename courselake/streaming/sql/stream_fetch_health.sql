SELECT endpoint, to_timestamp(floor(epoch(_accessed_at) / 3600) * 3600) AS window_start, count(*) AS count_responses,
       count(reason) AS count_rejected, count(*) FILTER (status = 429) AS count_throttled,
       count(*) - count(status) AS count_unanswered, count(reason) / count(*) AS reject_rate
FROM judged_response
GROUP BY 1, 2
