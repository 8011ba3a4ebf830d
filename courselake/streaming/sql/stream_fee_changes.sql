SELECT course_reference_number, _accessed_at AS changed_at,
       lag(fee) OVER (PARTITION BY course_reference_number ORDER BY _accessed_at) AS old_fee, fee AS new_fee,
       (new_fee - old_fee) / nullif(old_fee, 0) AS change_ratio
FROM (SELECT course_reference_number, _accessed_at, min(as_number(course_fees)) AS fee FROM courses GROUP BY 1, 2)
WHERE course_reference_number <> '' AND fee IS NOT NULL
QUALIFY old_fee <> new_fee
