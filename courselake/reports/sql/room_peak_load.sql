WITH daily AS (
    SELECT address, day::DATE AS day, count(*) AS n, count(*) FILTER (day = starts_on) AS starting
    FROM (SELECT address, starts_on, unnest(generate_series(starts_on, ends_on, INTERVAL 1 DAY)) AS day
          FROM a_run WHERE starts_on <= ends_on AND address_room_uuid IS NOT NULL AND address_postal_code <> '')
    GROUP BY 1, 2
)
SELECT address.*, * EXCLUDE (address)
FROM (SELECT address, sum(starting)::BIGINT AS count_course_runs, max(n) AS peak_load,
             first(day ORDER BY n DESC, day) AS peak_date, count(*) AS days_used,
             count(*) FILTER (n >= 2) AS days_shared
      FROM daily GROUP BY 1)
