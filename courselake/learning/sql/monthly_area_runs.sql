-- The true counts against which run_supply_forecast is measured.
SELECT area_of_training_id, date_trunc('month', starts_on)::DATE AS month_start, count(*) AS actual_runs
FROM a_run JOIN area_of USING (ref)
WHERE area_of_training_id <> '' AND starts_on IS NOT NULL
GROUP BY 1, 2
