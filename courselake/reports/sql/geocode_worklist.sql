SELECT code AS postal_code,
       if(EXISTS (FROM addresses a WHERE a.postal_code = code), 'no_coordinates', 'not_in_lookup') AS reason,
       count_course_runs, count_courses,
       (SELECT p.postal_code FROM position_of p
        WHERE regexp_full_match(code, '[0-9]{1,5}') AND p.postal_code = lpad(code, 6, '0')) AS suggested_postal_code
FROM (SELECT address_postal_code AS code, count(*) AS count_course_runs,
             count(DISTINCT nullif(ref, '')) AS count_courses
      FROM a_run ANTI JOIN position_of ON postal_code = address_postal_code
      WHERE code <> '' GROUP BY 1)
