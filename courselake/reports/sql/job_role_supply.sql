SELECT job_role, count(*) AS count_courses, count(DISTINCT nullif(uen, '')) AS count_providers,
       median(fee) AS median_fee, ifnull(sum(upcoming), 0)::BIGINT AS count_upcoming_runs
FROM serves_role JOIN a_course USING (ref)
LEFT JOIN (SELECT ref, count(*) AS upcoming FROM a_run WHERE starts_on >= DATE '2025-06-30' GROUP BY 1) USING (ref)
GROUP BY 1
