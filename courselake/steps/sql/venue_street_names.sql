SELECT address_room_uuid, address.address_postal_code, ifnull(block_number, address.address_block) AS address_block,
       ifnull(road_name, address.address_street) AS address_street
FROM used_venue LEFT JOIN addresses ON postal_code = address.address_postal_code
