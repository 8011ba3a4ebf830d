SELECT address_room_uuid, address.address_postal_code, ifnull(block_number, address.address_block) AS address_block,
       ifnull(road_name, address.address_street) AS address_street, address.address_building, address.address_floor,
       address.address_unit, address.address_room, latitutde AS latitude, longitude, count_courses, count_course_runs
FROM used_venue LEFT JOIN addresses ON postal_code = address.address_postal_code
