SELECT column_name, count(*) - count(cell) AS count_null, count(*) FILTER (cell = '') AS count_empty,
       count(*) FILTER (cell <> '') AS count_filled
FROM parsed_course_runs
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (response_id, run_index, _accessed_at))))
GROUP BY 1
