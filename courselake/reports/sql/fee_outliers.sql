WITH centred AS (
    SELECT ref, area_of_training_id, fee / hours AS hourly_fee, ln(hourly_fee) AS x,
           median(x) OVER (PARTITION BY area_of_training_id) AS m
    FROM a_course JOIN typed_detail_row USING (ref) JOIN area_of USING (ref)
    WHERE fee > 0 AND hours > 0 AND area_of_training_id <> ''
)
SELECT ref AS course_reference_number, area_of_training_id, hourly_fee, exp(m) AS typical_hourly_fee,
       CASE WHEN n >= 10 AND d >= 0.000001 THEN abs(0.6745 * (x - m) / d) > 3.5 END AS is_outlier
FROM centred
JOIN (SELECT area_of_training_id, count(*) AS n, median(abs(x - m)) AS d FROM centred GROUP BY 1)
    USING (area_of_training_id)
