-- The per-venue, per-run and per-trainer summaries that the models are made of.

CREATE VIEW used_venue AS
    SELECT address_room_uuid, address, count(DISTINCT ref) AS count_courses, count(course_run_id) AS count_course_runs
    FROM typed_run_row WHERE address_room_uuid IS NOT NULL GROUP BY 1, 2;

CREATE VIEW roster_of AS
    SELECT course_run_id, list_sort(list(DISTINCT ifnull(trainer_uuid, ''))) AS trainer_uuids,
           list_unique(list(trainer_uuid))::BIGINT AS count_trainers_with_info
    FROM current_trainers GROUP BY 1;

CREATE VIEW trainer_link AS
    SELECT DISTINCT t.trainer_uuid, t.course_reference_number, a.area_of_training_id, a.area_of_training_text,
           c.training_partner_uen, c.training_partner_name
    FROM current_trainers t
    LEFT JOIN area_of a ON a.ref = t.course_reference_number
    LEFT JOIN current_courses c ON c.course_reference_number = t.course_reference_number
                               AND c.training_partner_uen || c.training_partner_name IS NOT NULL
    WHERE t.trainer_uuid <> '';

CREATE VIEW trainer_identity AS
    SELECT trainer_uuid, trainer_id_number, trainer_id_type_code, trainer_name,
           encoded_birth_year(trainer_id_number) AS year_of_birth,
           ifnull((2025 - year_of_birth)::VARCHAR,
                  if(born_before_1968(trainer_id_number), '58 or older', 'Unknown')) AS age
    FROM (SELECT DISTINCT ON (trainer_uuid) * FROM current_trainers WHERE trainer_uuid <> ''
          ORDER BY _accessed_at DESC, COLUMNS(*) NULLS FIRST);

CREATE VIEW trainer_stated AS
    SELECT trainer_uuid, list_sort(list(DISTINCT ifnull(trainer_email, ''))) AS emails,
           list_sort(list(DISTINCT ifnull(trainer_practice_area, ''))) AS practice_areas,
           list_sort(list(DISTINCT ifnull(trainer_experience, ''))) AS experiences,
           list_unique(list(course_run_id))::BIGINT AS count_course_runs
    FROM current_trainers WHERE trainer_uuid <> '' GROUP BY 1;

CREATE VIEW trainer_partnered AS
    SELECT trainer_uuid,
           list({training_partner_uen: uen, training_partner_name: name} ORDER BY uen NULLS FIRST, name)
               AS training_partners,
           count(DISTINCT uen) AS count_training_partners
    FROM (SELECT DISTINCT trainer_uuid, training_partner_uen AS uen, training_partner_name AS name FROM trainer_link)
    GROUP BY 1;

CREATE VIEW trainer_specialised AS
    SELECT trainer_uuid, first([id, label] ORDER BY n DESC, id NULLS LAST, label NULLS FIRST) AS main_area,
           count(DISTINCT id) AS count_areas_of_training, sum(n)::BIGINT AS count_courses,
           list({area_of_training_id: id, area_of_training_text: label, count_by_area_of_training: n}
                ORDER BY id NULLS FIRST, label NULLS FIRST) AS areas_of_training
    FROM (SELECT trainer_uuid, area_of_training_id AS id, area_of_training_text AS label,
                 count(course_reference_number) AS n
          FROM trainer_link GROUP BY 1, 2, 3)
    GROUP BY 1;
