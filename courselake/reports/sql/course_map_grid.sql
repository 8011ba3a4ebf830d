SELECT cell_row, cell_column, count(*) AS count_course_runs, count(DISTINCT nullif(ref, '')) AS count_courses,
       count(DISTINCT nullif(uen, '')) AS count_providers,
       first(area ORDER BY area_runs DESC, area) FILTER (area <> '') AS top_area_id
FROM (SELECT floor(latitude * 100)::BIGINT AS cell_row, floor(longitude * 100)::BIGINT AS cell_column, ref, uen,
             area_of_training_id AS area, count(*) OVER (PARTITION BY cell_row, cell_column, area) AS area_runs
      FROM a_run JOIN position_of ON postal_code = address_postal_code
      LEFT JOIN a_course USING (ref) LEFT JOIN area_of USING (ref))
GROUP BY 1, 2
