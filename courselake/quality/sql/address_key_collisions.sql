SELECT address_room_uuid, address.*, count(*) OVER (PARTITION BY address_room_uuid) AS count_addresses,
       count_course_runs
FROM (SELECT address_room_uuid, address, count(*) AS count_course_runs
      FROM a_run WHERE address_room_uuid IS NOT NULL GROUP BY 1, 2)
QUALIFY count_addresses > 1
