SELECT course_run_training_mode, measure_name, len(sorted) AS count_values,
       sorted[(50 * count_values + 99) // 100] AS p50, sorted[(90 * count_values + 99) // 100] AS p90,
       sorted[(99 * count_values + 99) // 100] AS p99
FROM (SELECT course_run_training_mode, measure_name, list(gap ORDER BY gap) AS sorted
      FROM (SELECT course_run_training_mode, closes_on - opens_on AS registration_days,
                   starts_on - closes_on AS notice_days FROM a_run)
      UNPIVOT (gap FOR measure_name IN (registration_days, notice_days))
      GROUP BY 1, 2)
