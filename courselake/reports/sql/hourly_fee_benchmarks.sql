SELECT ['area_funding', 'area', NULL, 'all'][1 + grouping(area_of_training_id, course_funding_method)] AS grain,
       area_of_training_id, course_funding_method, count(*) AS count_courses,
       quantile_cont(fee / hours, 0.25) AS lower_quartile, median(fee / hours) AS median_fee,
       quantile_cont(fee / hours, 0.75) AS upper_quartile
FROM a_course JOIN typed_detail_row USING (ref) LEFT JOIN area_of USING (ref)
WHERE fee >= 0 AND hours > 0
GROUP BY ROLLUP (area_of_training_id, course_funding_method)
HAVING count_courses > 0
