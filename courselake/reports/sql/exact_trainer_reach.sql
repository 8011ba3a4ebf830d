-- The counts that approx_trainer_reach estimates.
SELECT ['area_quarter', 'area', 'quarter', 'all'][1 + grouping(area_of_training_id, began)], area_of_training_id, began,
       count(DISTINCT trainer_uuid)
FROM teaches_run
JOIN (SELECT *, date_trunc('quarter', starts_on)::DATE AS began FROM a_run WHERE began IS NOT NULL)
    USING (course_run_id)
LEFT JOIN area_of USING (ref)
GROUP BY CUBE (area_of_training_id, began)
