-- Every pair from which alternative_courses may choose.
WITH offered AS (
    SELECT ref, uen, job_role, count(*) OVER (PARTITION BY ref) AS n
    FROM serves_role JOIN a_course USING (ref) WHERE uen <> ''
)
SELECT a.ref AS course, b.ref AS alternative, count(*) / (a.n + b.n - count(*)) AS overlap
FROM offered a JOIN offered b ON a.job_role = b.job_role AND a.uen <> b.uen
GROUP BY a.ref, b.ref, a.n, b.n
HAVING overlap >= 0.5
