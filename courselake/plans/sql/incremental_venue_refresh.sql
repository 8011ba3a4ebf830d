SELECT COLUMNS('^address_'),
       count(DISTINCT course_reference_number) FILTER (NOT is_after) AS courses_before,
       count(DISTINCT course_reference_number) FILTER (is_after) AS courses_after,
       count(DISTINCT course_run_id) FILTER (NOT is_after) AS runs_before,
       count(DISTINCT course_run_id) FILTER (is_after) AS runs_after
FROM (SELECT *, false AS is_after FROM current_course_runs UNION ALL SELECT *, true FROM merged_run)
WHERE COLUMNS('^address_') IS NOT NULL
GROUP BY ALL
HAVING courses_before <> courses_after OR runs_before <> runs_after
