WITH RECURSIVE holders AS (
    SELECT job_role, list(ref) AS refs, (SELECT count(DISTINCT ref) FROM serves_role) AS total
    FROM serves_role GROUP BY 1
), bundles (roles, refs, total) AS (
    SELECT [job_role], refs, total FROM holders
    UNION ALL
    SELECT list_append(roles, job_role), list(ref), total
    FROM (SELECT roles, total, unnest(refs) AS ref FROM bundles) JOIN serves_role USING (ref)
    WHERE job_role > roles[-1]
    GROUP BY roles, job_role, total
    HAVING count(*) >= 3 AND count(*) * 1000 >= total
)
SELECT roles AS job_roles, len(roles)::INT AS bundle_size, len(refs) AS count_courses, len(refs) / total AS course_share
FROM bundles WHERE len(roles) >= 2
