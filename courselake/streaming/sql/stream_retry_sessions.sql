WITH paced AS (
    SELECT request_key, _accessed_at, reason,
           epoch_us(_accessed_at) - lag(epoch_us(_accessed_at)) OVER (PARTITION BY request_key ORDER BY _accessed_at)
               AS pause
    FROM judged_response WHERE endpoint = 'detail' AND request_key <> ''
)
SELECT request_key, min(_accessed_at) AS session_start, max(_accessed_at) AS session_end,
       count(*) AS count_attempts, count(reason) AS count_rejected,
       CASE count(reason) WHEN 0 THEN 'clean' WHEN count(*) THEN 'failed' ELSE 'mixed' END AS outcome
FROM (SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY request_key ORDER BY _accessed_at) AS nth FROM paced)
GROUP BY request_key, nth
