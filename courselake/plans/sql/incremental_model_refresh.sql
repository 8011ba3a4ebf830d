-- The run model is built whole three times: over the logs (step 0), after the listings (1) and after the details (2).
WITH courses_at AS (
    SELECT DISTINCT ON (step, course_reference_number) *
    FROM (SELECT unnest([0, 1, 2]) AS step, * FROM courses
          UNION ALL
          SELECT unnest([1, 2]), * EXCLUDE (response_id, group_index, _accessed_at)
          FROM parsed_courses JOIN loaded_page USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), areas_at AS (
    SELECT DISTINCT ON (step, course_reference_number) *
    FROM (SELECT unnest([0, 1, 2]) AS step, * FROM training_areas
          UNION ALL
          SELECT unnest([1, 2]), * EXCLUDE (response_id, group_index, area_index, _accessed_at)
          FROM parsed_training_areas JOIN loaded_page USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), wanted AS (
    SELECT DISTINCT response_id FROM detail_responses JOIN courses_at ON request_key = course_reference_number
), final_details AS (
    SELECT DISTINCT ON (course_reference_number) *
    FROM (FROM course_details UNION ALL BY NAME FROM parsed_course_details JOIN wanted USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), runs_at AS (
    SELECT DISTINCT ON (step, course_run_id) *,
           md5(address_block || address_street || address_floor || address_unit
               || address_building || address_postal_code || address_room) AS address_room_uuid
    FROM (SELECT unnest([0, 1, 2]) AS step, * FROM course_runs
          UNION ALL BY NAME SELECT 2 AS step, * FROM parsed_course_runs JOIN wanted USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), trainers_at AS (
    SELECT DISTINCT ON (step, course_run_id, trainer_id_number, trainer_uuid) *
    FROM (SELECT unnest([0, 1, 2]) AS step, * FROM trainers
          UNION ALL BY NAME SELECT 2 AS step, * FROM parsed_trainers JOIN wanted USING (response_id))
    ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST
), rosters_at AS (
    SELECT step, course_run_id, list_sort(list(DISTINCT ifnull(trainer_uuid, ''))) AS trainer_uuids,
           count(DISTINCT trainer_uuid) AS informed
    FROM trainers_at GROUP BY ALL
), model_at AS (
    SELECT step, course_run_id, course_reference_number, area_of_training_id, area_of_training_text,
           starts_on AS course_run_start_date, ends_on AS course_run_end_date,
           opens_on AS registration_start_date, closes_on AS registration_end_date,
           course_run_training_mode, course_intake_size, address_room_uuid, training_partner_uen, training_partner_name,
           trainer_uuids, ifnull(informed, 0) AS count_trainers_with_info,
           starts_on - closes_on AS days_registration_end_2_course_start,
           closes_on - opens_on AS days_registration_start2end
    FROM (SELECT *, as_date(course_run_start_date) AS starts_on, as_date(course_run_end_date) AS ends_on,
                 as_date(registration_start_date) AS opens_on, as_date(registration_end_date) AS closes_on
          FROM runs_at)
    LEFT JOIN areas_at USING (step, course_reference_number)
    LEFT JOIN courses_at USING (step, course_reference_number)
    LEFT JOIN rosters_at USING (step, course_run_id)
), changed AS (
    SELECT course_run_id AS changed_run, list(['listings', 'details'][step] ORDER BY step) AS loads
    FROM (FROM model_at WHERE step > 0 EXCEPT SELECT * REPLACE (step + 1 AS step) FROM model_at)
    GROUP BY ALL
), final_courses AS (
    SELECT course_reference_number AS ref, training_partner_uen AS uen, training_partner_name AS name,
           as_number(course_fees) AS fee, as_integer(count_attendees) AS attendees
    FROM courses_at LEFT JOIN final_details USING (course_reference_number) WHERE step = 2
), final_venues AS (
    SELECT address_room_uuid AS venue, COLUMNS('^address_'), count(course_run_id) AS held
    FROM runs_at WHERE step = 2 GROUP BY ALL
), final_trainers AS (
    SELECT trainer_uuid, count(DISTINCT uen) FILTER (name IS NOT NULL) AS partners
    FROM trainers_at LEFT JOIN final_courses ON ref = course_reference_number
    WHERE step = 2 AND trainer_uuid <> '' GROUP BY ALL
)
SELECT model_at.* EXCLUDE (step), ifnull(loads, []) AS changed_by,
       (SELECT fee FROM final_courses WHERE ref = course_reference_number) AS course_fees_sgd,
       (SELECT sum(attendees)::BIGINT FROM final_courses
        WHERE uen = training_partner_uen AND name = training_partner_name) AS provider_attendees,
       (SELECT max(held) FROM final_venues WHERE venue = model_at.address_room_uuid) AS venue_runs,
       (SELECT sum(partners)::BIGINT FROM final_trainers
        WHERE trainer_uuid IN (SELECT unnest(trainer_uuids))) AS trainer_partners
FROM model_at LEFT JOIN changed ON changed_run IS NOT DISTINCT FROM course_run_id
WHERE step = 2
