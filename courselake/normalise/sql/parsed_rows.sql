-- The landed responses, judged and flattened level by level.

CREATE VIEW a_response AS
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS payload
    FROM (SELECT DISTINCT 'listing' AS endpoint, page_offset::VARCHAR AS request_key, * FROM listing_pages
          UNION ALL BY NAME
          SELECT DISTINCT 'detail' AS endpoint, * FROM detail_responses);

CREATE VIEW judged_response AS
    SELECT *,
           CASE WHEN status IS NULL THEN 'no_response'
                WHEN status <> 200 THEN 'bad_status'
                WHEN payload IS NULL
                  OR list_bool_or([len(names) > list_unique(names) FOR names IN
                                   list_append(json_keys(payload, '$..*'), json_keys(payload))]) THEN 'invalid_json'
                WHEN endpoint = 'listing' AND json_type(payload, '$.grouped.GroupID.groups') IS DISTINCT FROM 'ARRAY'
                  OR endpoint = 'detail' AND json_type(payload, '$.data') IS NULL THEN 'missing_payload' END AS reason
    FROM a_response;

CREATE VIEW judged_page AS
    SELECT *, CASE WHEN reason IS NULL THEN payload -> '$.grouped.GroupID.groups[*]' END AS result_groups
    FROM judged_response WHERE endpoint = 'listing';

CREATE VIEW listed_group AS
    SELECT *, result_group -> '$.doclist.docs[0]' AS doc,
           raw_text(result_group -> '$.doclist.docs[0].Course_Ref_No') AS course_reference_number
    FROM (SELECT response_id, _accessed_at, unnest(result_groups) AS result_group,
                 (generate_subscripts(result_groups, 1) - 1)::INT AS group_index
          FROM judged_page);

CREATE VIEW parsed_courses AS
    SELECT response_id, group_index, raw_text(result_group -> '$.groupValue') AS course_uuid, course_reference_number,
           raw_text(doc -> '$.Course_Created_Date') AS course_created_date,
           raw_text(doc -> '$.Course_Start_Date_Nearest') AS course_nearest_start_date,
           raw_text(doc -> '$.Course_Funding') AS course_funding_method,
           raw_text(doc -> '$.Course_Quality_NumberOfRespondents') AS quality_count_respondents,
           raw_text(doc -> '$.Course_Quality_Stars_Rating') AS quality_rating_out_of_5,
           raw_text(doc -> '$.Course_Title') AS course_title,
           raw_text(doc -> '$.Len_of_Course_Duration_facet') AS course_duration,
           raw_text(doc -> '$.Tol_Cost_of_Trn_Per_Trainee') AS course_fees,
           raw_text(doc -> '$.Organisation_Name') AS training_partner_name,
           raw_text(doc -> '$.UEN') AS training_partner_uen,
           raw_text(doc -> '$.EXT_Course_Ref_No') AS training_partner_course_reference,
           _accessed_at
    FROM listed_group;

CREATE VIEW parsed_training_areas AS
    SELECT response_id, group_index, i::INT AS area_index, course_reference_number,
           raw_text(ids[i + 1]) AS area_of_training_id, raw_text(texts[i + 1]) AS area_of_training_text, _accessed_at
    FROM (SELECT *, unnest(range(least(len(ids), len(texts)))) AS i
          FROM (SELECT *, doc -> '$.Area_of_Training[*]' AS ids, doc -> '$.Area_of_Training_text[*]' AS texts
                FROM listed_group));

CREATE VIEW parsed_course_languages AS
    SELECT response_id, group_index, (i - 1)::INT AS language_index, course_reference_number,
           stripped(spoken) AS language_of_instruction, _accessed_at
    FROM (SELECT *, raw_text(item) AS spoken
          FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i
                FROM (SELECT *, doc -> '$.Medium_of_Instruction_text[*]' AS items FROM listed_group)));

CREATE VIEW parsed_initiative_tags AS
    SELECT response_id, group_index, tag_source, (i - 1)::INT AS tag_index, course_reference_number,
           raw_text(item) AS initiatives_tag, _accessed_at
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i
          FROM (SELECT *, 'featured' AS tag_source, doc -> '$.Tags_text_FeaturedInitiatives[*]' AS items
                FROM listed_group
                UNION ALL
                SELECT *, 'programme', doc -> '$.Tags_text_SFInitiatives[*]' FROM listed_group));

CREATE VIEW course_document AS
    SELECT response_id, request_key, _accessed_at, payload -> '$.data' AS doc,
           raw_text(payload -> '$.data.courseReferenceNumber') AS course_reference_number
    FROM judged_response WHERE endpoint = 'detail' AND reason IS NULL;

CREATE VIEW parsed_course_details AS
    SELECT response_id, request_key, course_reference_number,
           raw_text(doc -> '$.courseTitle') AS course_title,
           raw_text(doc -> '$.courseObjective') AS course_objective,
           raw_text(doc -> '$.courseContent') AS course_content,
           raw_text(doc -> '$.entryRequirement') AS entry_requirement,
           raw_text(doc -> '$.numberOfTrainingDay') AS training_days,
           raw_text(doc -> '$.totalTrainingDurationHour') AS training_duration_hours,
           raw_text(doc -> '$.courseAttendeeCount') AS count_attendees,
           raw_text(doc -> '$.qualificationAttained.qualificationAttainedCode') AS qualification_attained_id,
           raw_text(doc -> '$.qualificationAttained.description') AS qualification_attained_name,
           _accessed_at
    FROM course_document;

CREATE VIEW parsed_mode_of_trainings AS
    SELECT response_id, (i - 1)::INT AS mode_index, course_reference_number,
           raw_text(item -> '$.description') AS mode_of_training_description, _accessed_at
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i
          FROM (SELECT *, doc -> '$.modeOfTrainings[*]' AS items FROM course_document));

CREATE VIEW document_roles AS
    SELECT response_id, course_reference_number,
           CASE WHEN json_type(doc, '$.relevantJobRoles') = 'VARCHAR'
                THEN [stripped(piece) FOR piece IN string_split(doc ->> '$.relevantJobRoles', ',')
                      IF stripped(piece) <> ''] END AS roles,
           _accessed_at
    FROM course_document;

CREATE VIEW parsed_job_roles AS
    SELECT response_id, (generate_subscripts(roles, 1) - 1)::INT AS role_index, course_reference_number,
           unnest(roles) AS job_role, _accessed_at
    FROM document_roles;

CREATE VIEW run_object AS
    SELECT response_id, (i - 1)::INT AS run_index, course_reference_number,
           raw_text(item -> '$.courseRunId') AS course_run_id, item AS doc, _accessed_at
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i
          FROM (SELECT * EXCLUDE (doc), doc -> '$.courseRuns[*]' AS items FROM course_document))
    WHERE json_type(item) = 'OBJECT';

CREATE VIEW parsed_course_runs AS
    SELECT response_id, run_index, course_reference_number, course_run_id,
           raw_text(doc -> '$.courseStartDate') AS course_run_start_date,
           raw_text(doc -> '$.courseEndDate') AS course_run_end_date,
           raw_text(doc -> '$.registrationOpeningDate') AS registration_start_date,
           raw_text(doc -> '$.registrationClosingDate') AS registration_end_date,
           raw_text(doc -> '$.modeOfTraining') AS course_run_training_mode,
           raw_text(doc -> '$.intakeSize') AS course_intake_size,
           raw_text(doc -> '$.block') AS address_block,
           raw_text(doc -> '$.street') AS address_street,
           raw_text(doc -> '$.floor') AS address_floor,
           raw_text(doc -> '$.unit') AS address_unit,
           raw_text(doc -> '$.building') AS address_building,
           raw_text(doc -> '$.postalCode') AS address_postal_code,
           raw_text(doc -> '$.room') AS address_room,
           _accessed_at
    FROM run_object;

CREATE VIEW link_object AS
    SELECT response_id, run_index, (i - 1)::INT AS link_index, course_reference_number, course_run_id,
           item -> '$.trainer' AS doc, _accessed_at
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS i
          FROM (SELECT * EXCLUDE (doc), doc -> '$.linkCourseRunTrainer[*]' AS items FROM run_object))
    WHERE json_type(item) = 'OBJECT';

CREATE VIEW parsed_trainers AS
    SELECT response_id, run_index, link_index, course_reference_number, course_run_id,
           raw_text(doc -> '$.trainerId') AS trainer_id,
           raw_text(doc -> '$.idNumber') AS trainer_id_number,
           raw_text(doc -> '$.idTypeCode') AS trainer_id_type_code,
           raw_text(doc -> '$.uuid') AS trainer_uuid,
           raw_text(doc -> '$.name') AS trainer_name,
           raw_text(doc -> '$.email') AS trainer_email,
           raw_text(doc -> '$.domainAreaOfPractice') AS trainer_practice_area,
           raw_text(doc -> '$.qualificationLevel') AS trainer_qualification_level,
           raw_text(doc -> '$.experience') AS trainer_experience,
           _accessed_at
    FROM link_object;
