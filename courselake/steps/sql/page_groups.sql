SELECT response_id, group_index, raw_text(result_group -> '$.groupValue') AS course_uuid, course_reference_number,
       _accessed_at, json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS has_document
FROM listed_group
