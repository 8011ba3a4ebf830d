WITH folded AS (
    SELECT course_reference_number AS ref, address_block, address_street, address_floor, address_unit,
           address_building, address_postal_code, address_room,
           [regexp_replace(lower(stripped(part)), '[\t-\r\x{85}\pZ]+', ' ', 'g')
            FOR part IN [coalesce(field, '') FOR field IN [address_postal_code, address_floor, address_unit, address_room]]
           ] AS parts
    FROM a_run
), placed AS (
    SELECT * EXCLUDE (parts),
           if(regexp_full_match(parts[1], '[0-9]{1,5}'), lpad(parts[1], 6, '0'), parts[1]) AS clean_postal_code,
           parts[2] AS clean_floor, parts[3] AS clean_unit, parts[4] AS clean_room
    FROM folded
), spelling AS (
    SELECT * EXCLUDE (ref), count(*) AS count_course_runs FROM placed GROUP BY ALL
), room AS (
    SELECT COLUMNS('^clean_'), count(*) AS room_runs, count(DISTINCT nullif(ref, '')) AS room_courses
    FROM placed GROUP BY ALL
)
SELECT spelling.*,
       row_number() OVER (
           same_room ORDER BY count_course_runs DESC, address_block NULLS FIRST, address_street NULLS FIRST,
           address_floor NULLS FIRST, address_unit NULLS FIRST, address_building NULLS FIRST,
           address_postal_code NULLS FIRST, address_room NULLS FIRST
       ) = 1 AS is_canonical,
       count(*) OVER same_room AS room_addresses, room_runs, room_courses
FROM spelling NATURAL JOIN room
WHERE clean_postal_code NOT IN ('', '000000')
WINDOW same_room AS (PARTITION BY clean_postal_code, clean_floor, clean_unit, clean_room)
