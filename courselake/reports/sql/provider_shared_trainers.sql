WITH sized AS (SELECT *, count(*) OVER (PARTITION BY uen) AS n FROM on_staff)
SELECT a.uen AS first_uen, b.uen AS second_uen, count(*) AS count_shared_trainers,
       a.n AS first_staff, b.n AS second_staff, count(*) / (a.n + b.n - count(*)) AS staff_overlap
FROM sized a JOIN sized b USING (trainer_uuid)
WHERE a.uen < b.uen
GROUP BY 1, 2, 4, 5
