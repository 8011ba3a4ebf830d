SELECT course_reference_number, list_sort(list_distinct(list(language_of_instruction))) AS languages_of_instruction,
       len(languages_of_instruction) AS count_languages
FROM course_languages GROUP BY 1
