-- The courses, runs, trainers and places that the logs describe.
-- Every log also has current_<log>, with a row per key, and snapshot_<log>, with a row per key and stamp.

CREATE VIEW typed_course_row AS
    SELECT *, course_reference_number AS ref, training_partner_uen AS uen,
           as_number(course_fees) AS fee, as_number(quality_rating_out_of_5) AS rating,
           as_integer(quality_count_respondents) AS respondents, as_date(course_created_date) AS created_on
    FROM current_courses;

CREATE VIEW typed_detail_row AS
    SELECT *, course_reference_number AS ref,
           as_number(training_duration_hours) AS hours, as_integer(count_attendees) AS attendees
    FROM current_course_details;

CREATE VIEW typed_run_row AS
    SELECT *, course_reference_number AS ref, as_integer(course_intake_size) AS seats,
           as_date(course_run_start_date) AS starts_on, as_date(course_run_end_date) AS ends_on,
           as_date(registration_start_date) AS opens_on, as_date(registration_end_date) AS closes_on,
           struct_pack(address_block, address_street, address_floor, address_unit,
                       address_building, address_postal_code, address_room) AS address,
           md5(address_block || address_street || address_floor || address_unit
               || address_building || address_postal_code || address_room) AS address_room_uuid
    FROM current_course_runs;

CREATE VIEW a_course AS
    SELECT * FROM typed_course_row WHERE ref <> '';

CREATE VIEW a_run AS
    SELECT * FROM typed_run_row WHERE course_run_id <> '';

CREATE VIEW area_of AS
    SELECT DISTINCT ON (ref) course_reference_number AS ref, area_of_training_id, area_of_training_text
    FROM training_areas
    ORDER BY _accessed_at DESC, area_of_training_id NULLS FIRST, area_of_training_text NULLS FIRST;

CREATE VIEW mode_of AS
    SELECT DISTINCT ON (ref) course_reference_number AS ref, mode_of_training_description
    FROM mode_of_trainings
    ORDER BY _accessed_at DESC, mode_of_training_description NULLS FIRST;

CREATE VIEW serves_role AS
    SELECT DISTINCT course_reference_number AS ref, job_role FROM job_roles WHERE ref <> '' AND job_role <> '';

CREATE VIEW person_row AS
    SELECT * FROM trainers WHERE trainer_uuid <> '' AND trainer_name IS DISTINCT FROM 'To Be Advised';

CREATE VIEW teaches_run AS
    SELECT DISTINCT trainer_uuid, course_run_id FROM person_row WHERE course_run_id <> '';

CREATE VIEW teaches_course AS
    SELECT DISTINCT trainer_uuid, course_reference_number AS ref FROM person_row WHERE ref <> '';

CREATE VIEW on_staff AS
    SELECT DISTINCT trainer_uuid, uen FROM teaches_course JOIN a_course USING (ref) WHERE uen <> '';

CREATE VIEW position_of AS
    SELECT DISTINCT ON (postal_code) postal_code, latitutde AS latitude, longitude
    FROM addresses
    WHERE postal_code <> '' AND abs(latitutde) <= 90 AND abs(longitude) <= 180
    ORDER BY latitutde, longitude;

CREATE VIEW distance_between AS
    SELECT a.postal_code AS origin, b.postal_code AS destination,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
                 * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS metres
    FROM position_of a, position_of b;
