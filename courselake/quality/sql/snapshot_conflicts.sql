WITH versions AS (
    SELECT DISTINCT *
    FROM (SELECT 'courses' AS table_name, course_reference_number AS record_key, _accessed_at, to_json(t) AS fields
          FROM courses t
          UNION ALL SELECT 'course_details', course_reference_number, _accessed_at, to_json(t) FROM course_details t
          UNION ALL SELECT 'course_runs', course_run_id, _accessed_at, to_json(t) FROM course_runs t)
    WHERE record_key <> ''
    QUALIFY _accessed_at = max(_accessed_at) OVER (PARTITION BY table_name, record_key)
), per_column AS (
    SELECT table_name, record_key, _accessed_at, name, count(*) AS n, count(DISTINCT (fields -> name)::VARCHAR) AS kinds
    FROM (SELECT *, unnest(json_keys(fields)) AS name FROM versions)
    GROUP BY 1, 2, 3, 4
)
SELECT table_name, record_key, _accessed_at, n AS count_versions, list(name ORDER BY name) AS conflicting_columns
FROM per_column WHERE kinds > 1
GROUP BY 1, 2, 3, 4
