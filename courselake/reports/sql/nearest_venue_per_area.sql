SELECT origin AS postal_code, area_of_training_id,
       min((whole_metres, destination))[2] AS nearest_postal_code, min(whole_metres) AS distance_m,
       sum(if(whole_metres <= 2000, runs, 0))::BIGINT AS runs_within_2km
FROM (SELECT *, floor(metres + 0.5)::BIGINT AS whole_metres FROM distance_between)
JOIN (SELECT address_postal_code AS destination, area_of_training_id, count(*) AS runs
      FROM a_run JOIN area_of USING (ref) WHERE area_of_training_id <> '' GROUP BY 1, 2) USING (destination)
GROUP BY 1, 2
