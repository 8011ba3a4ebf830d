WITH objects AS (
    SELECT 'listing_course' AS object_kind, doc, _accessed_at FROM listed_group
    UNION ALL SELECT 'detail_course', doc, _accessed_at FROM course_document
    UNION ALL SELECT 'run', doc, _accessed_at FROM run_object
    UNION ALL SELECT 'trainer', doc, _accessed_at FROM link_object
)
SELECT object_kind, member_name, type_name(item) AS json_type, count(*) AS count_occurrences,
       min(_accessed_at) AS first_seen_at, max(_accessed_at) AS last_seen_at
FROM (SELECT object_kind, _accessed_at, unnest(json_keys(doc)) AS member_name, unnest(doc -> '$.*') AS item
      FROM objects WHERE json_type(doc) = 'OBJECT')
GROUP BY 1, 2, 3
