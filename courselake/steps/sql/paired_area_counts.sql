SELECT response_id, group_index, g.course_reference_number, count(area_index)::INT AS count_pairs
FROM listed_group g LEFT JOIN parsed_training_areas USING (response_id, group_index)
GROUP BY 1, 2, 3
