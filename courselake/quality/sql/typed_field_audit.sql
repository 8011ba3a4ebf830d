WITH cells AS (
    SELECT 'courses' AS table_name, _accessed_at, column_name, cell
    FROM courses UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_date$|^quality_|^course_fees$')))
    UNION ALL
    SELECT 'course_details', _accessed_at, column_name, cell
    FROM course_details UNPIVOT INCLUDE NULLS (cell FOR column_name IN (training_duration_hours, count_attendees))
    UNION ALL
    SELECT 'course_runs', _accessed_at, column_name, cell
    FROM course_runs UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_date$|^course_intake_size$')))
), judged AS (
    SELECT *, CASE WHEN suffix(column_name, '_date') THEN as_date(cell) IS NOT NULL
                   WHEN regexp_matches(column_name, 'count|size') THEN as_integer(cell) IS NOT NULL
                   ELSE as_number(cell) IS NOT NULL END AS readable
    FROM cells
)
SELECT table_name, column_name, utc_day(_accessed_at) AS load_date, count(*) AS count_rows,
       count(*) FILTER (cell IS NULL) AS count_null, count(*) FILTER (cell = '') AS count_empty,
       count(*) FILTER (readable) AS count_readable, count(*) FILTER (cell <> '' AND NOT readable) AS count_unreadable
FROM judged
GROUP BY 1, 2, 3
