WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY job_role) AS n, count(DISTINCT ref) OVER () AS total FROM serves_role
), pairs AS (
    SELECT a.job_role, b.job_role AS related_role, count(*) AS count_shared_courses,
           count(*) * max(a.total) / max(a.n * b.n) AS lift
    FROM counted a JOIN counted b ON a.ref = b.ref AND a.job_role <> b.job_role
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT job_role,
       row_number() OVER (PARTITION BY job_role ORDER BY lift DESC, count_shared_courses DESC, related_role)::INT
           AS related_rank,
       related_role, count_shared_courses, lift
FROM pairs
QUALIFY related_rank <= 5
