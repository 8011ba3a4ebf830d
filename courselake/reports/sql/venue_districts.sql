WITH RECURSIVE used AS (
    SELECT address_postal_code AS code, ref, count(*) AS runs FROM a_run GROUP BY 1, 2
), walks AS (
    SELECT origin, destination FROM distance_between
    WHERE metres <= 500 AND origin IN (SELECT code FROM used) AND destination IN (SELECT code FROM used)
), reach (postal_code, code) AS (
    SELECT * FROM walks UNION SELECT postal_code, destination FROM reach JOIN walks ON origin = code
)
SELECT postal_code, sum(if(code = postal_code, runs, 0))::BIGINT AS count_course_runs, min(code) AS district_id,
       count(DISTINCT code) AS district_venues, sum(runs)::BIGINT AS district_runs,
       count(DISTINCT nullif(ref, '')) AS district_courses
FROM reach JOIN used USING (code)
GROUP BY 1
