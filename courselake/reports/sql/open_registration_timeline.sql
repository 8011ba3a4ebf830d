WITH periods AS (
    SELECT area_of_training_id AS area, opens_on, closes_on, seats
    FROM a_run LEFT JOIN area_of USING (ref) WHERE opens_on <= closes_on
)
SELECT area_of_training_id, calendar_date, count(*) FILTER (opens_on = calendar_date) AS count_opening,
       count(*) FILTER (closes_on = calendar_date) AS count_closing, count(*) AS count_open,
       sum(greatest(seats, 0))::BIGINT AS seats_open
FROM (SELECT DISTINCT area AS area_of_training_id, unnest([opens_on, closes_on]) AS calendar_date FROM periods)
JOIN periods ON area IS NOT DISTINCT FROM area_of_training_id AND calendar_date BETWEEN opens_on AND closes_on
GROUP BY 1, 2
