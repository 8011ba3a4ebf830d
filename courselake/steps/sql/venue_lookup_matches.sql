SELECT address.*, count_courses, count_course_runs, block_number, road_name, latitutde AS latitude, longitude
FROM used_venue LEFT JOIN addresses ON postal_code = address.address_postal_code
